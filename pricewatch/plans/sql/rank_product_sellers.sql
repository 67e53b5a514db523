-- Sellers ranked per product and day by exact mean; ties share the lowest rank.
WITH m AS (
  SELECT product, obs_date, seller,
         CAST(SUM(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_price
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
)
SELECT product, obs_date, seller, mean_price,
       CAST(RANK() OVER (PARTITION BY product, obs_date ORDER BY mean_price) AS INTEGER) AS price_rank
FROM m
