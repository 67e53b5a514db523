-- Per product we offer: our latest rank, its date and seller count, and our date count.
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
)
SELECT product, MAX(obs_date) AS last_date,
       arg_max(our_rank, obs_date) AS our_rank,
       arg_max(n_sellers, obs_date) AS n_sellers,
       COUNT(*) AS n_dates
FROM r GROUP BY product
