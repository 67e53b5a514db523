-- Stretches of observed days with the same lowest price, per product and seller.
WITH d AS (
  SELECT product, seller, obs_date, MIN(price) AS price FROM price_history
  WHERE price IS NOT NULL AND seller IS NOT NULL GROUP BY product, seller, obs_date
), b AS (
  SELECT *, LAG(price) OVER w AS prev_price,
         ROW_NUMBER() OVER w - ROW_NUMBER() OVER (PARTITION BY product, seller, price ORDER BY obs_date) AS island
  FROM d WINDOW w AS (PARTITION BY product, seller ORDER BY obs_date)
)
SELECT product, seller, MIN(obs_date) AS from_date, MAX(obs_date) AS to_date, COUNT(*) AS n_days, price,
       ARG_MIN(CASE WHEN prev_price IS NULL THEN -1 ELSE prev_price END, obs_date) AS before,
       NULLIF(before, -1) AS prev_price
FROM b GROUP BY product, seller, price, island
