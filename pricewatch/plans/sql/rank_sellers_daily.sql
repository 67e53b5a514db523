-- Sellers ranked per day by exact mean over all products.
WITH m AS (
  SELECT obs_date, seller,
         CAST(SUM(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (CAST(COUNT(*) AS DOUBLE) * 100.0) AS mean_price
  FROM (SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY obs_date, seller
)
SELECT obs_date, seller, mean_price,
       CAST(RANK() OVER (PARTITION BY obs_date ORDER BY mean_price) AS INTEGER) AS seller_rank
FROM m
