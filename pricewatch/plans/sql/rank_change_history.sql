-- Every change of our rank between consecutive dates on which we offered the product.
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
         LAG(obs_date) OVER (PARTITION BY product ORDER BY obs_date) AS prev_date,
         LAG(our_rank) OVER (PARTITION BY product ORDER BY obs_date) AS prev_rank
  FROM r
)
SELECT product, prev_date, prev_rank, obs_date AS curr_date, our_rank AS curr_rank
FROM l WHERE prev_rank IS NOT NULL AND prev_rank <> our_rank
