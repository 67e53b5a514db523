-- The highest whole-cent price with exactly target_rank - 1 competitors strictly below it.
WITH m AS (
  SELECT product, obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
), o AS (SELECT * FROM m WHERE seller = 'Our company'),
c AS (
  SELECT DISTINCT m.product, m.obs_date, m.s // m.n AS cents FROM m JOIN o USING (product, obs_date)
  WHERE m.seller <> 'Our company'
)
SELECT c.product, c.obs_date,
       CAST(1 + (COUNT(*) FILTER (WHERE m.seller <> 'Our company' AND m.s < c.cents * m.n)) AS INTEGER) AS target_rank,
       CAST(c.cents / 100.0 AS DECIMAL(18, 2)) AS max_price,
       CAST(1 + (COUNT(*) FILTER (WHERE m.s * o.n < o.s * m.n)) AS INTEGER) AS our_rank
FROM c JOIN m USING (product, obs_date) JOIN o USING (product, obs_date)
GROUP BY c.product, c.obs_date, c.cents
