-- Per competitor and month: product-days where its exact mean is below, equal to or above ours.
WITH m AS (
  SELECT product, obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
), o AS (SELECT * FROM m WHERE seller = 'Our company')
SELECT c.seller, CAST(date_trunc('month', c.obs_date) AS DATE) AS month,
       COUNT(*) AS n_product_days,
       COUNT(*) FILTER (WHERE c.s * o.n < o.s * c.n) AS n_cheaper,
       COUNT(*) FILTER (WHERE c.s * o.n = o.s * c.n) AS n_equal,
       COUNT(*) FILTER (WHERE c.s * o.n > o.s * c.n) AS n_dearer,
       CAST(COUNT(*) FILTER (WHERE c.s * o.n < o.s * c.n) AS DOUBLE) / COUNT(*) AS undercut_share
FROM m c JOIN o ON o.product = c.product AND o.obs_date = c.obs_date
WHERE c.seller <> 'Our company'
GROUP BY c.seller, month
