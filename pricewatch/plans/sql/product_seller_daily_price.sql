-- Exact mean per product, day and seller, unrounded.
SELECT product, obs_date, seller,
       CAST(SUM(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_price,
       COUNT(*) AS n_offers
FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
      WHERE price IS NOT NULL AND seller IS NOT NULL)
GROUP BY product, obs_date, seller
