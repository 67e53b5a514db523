-- Our daily rank: 1 plus the sellers whose exact daily mean is strictly below ours.
WITH m AS (
  SELECT obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY obs_date, seller
)
SELECT o.obs_date,
       CAST(1 + (SELECT COUNT(*) FROM m x WHERE x.obs_date = o.obs_date AND x.s * o.n < o.s * x.n) AS INTEGER)
         AS our_rank
FROM m o WHERE o.seller = 'Our company'
