-- Per product, our ranks on our last two dates, when they differ.
WITH m AS (
  SELECT product, obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
), r AS (
  SELECT o.product, o.obs_date,
         CAST(1 + COUNT(*) FILTER (WHERE x.s * o.n < o.s * x.n) AS INTEGER) AS our_rank,
         COUNT(*) AS n_sellers
  FROM m o JOIN m x ON x.product = o.product AND x.obs_date = o.obs_date
  WHERE o.seller = 'Our company'
  GROUP BY o.product, o.obs_date
), l AS (
  SELECT product, obs_date, our_rank,
         ROW_NUMBER() OVER (PARTITION BY product ORDER BY obs_date DESC) AS rn
  FROM r
)
SELECT c.product, p.obs_date AS prev_date, p.our_rank AS prev_rank,
       c.obs_date AS curr_date, c.our_rank AS curr_rank
FROM l c JOIN l p ON p.product = c.product AND c.rn = 1 AND p.rn = 2
WHERE p.our_rank <> c.our_rank
