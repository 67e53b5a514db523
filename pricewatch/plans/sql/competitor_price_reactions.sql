-- Each competitor's first price change in the week after each price change of ours that it faced.
WITH d AS (
  SELECT product, seller, obs_date, MIN(price) AS price FROM price_history
  WHERE price IS NOT NULL AND seller IS NOT NULL GROUP BY product, seller, obs_date
), l AS (
  SELECT *, LAG(price) OVER (PARTITION BY product, seller ORDER BY obs_date) AS prev FROM d
), c AS (SELECT product, seller, obs_date, price > prev AS rises FROM l WHERE prev <> price),
s AS (SELECT product, seller, MIN(obs_date) AS first_day, MAX(obs_date) AS last_day FROM d WHERE seller <> 'Our company' GROUP BY 1, 2),
f AS (
  SELECT s.product, s.seller, o.obs_date, o.rises FROM s JOIN c o ON o.product = s.product AND o.seller = 'Our company'
  WHERE s.first_day <= o.obs_date AND s.last_day > o.obs_date
), a AS (
  SELECT f.product, f.seller, f.obs_date, f.rises, MIN(t.obs_date) AS answered, ARG_MIN(t.rises, t.obs_date) AS answer
  FROM f LEFT JOIN c t ON t.product = f.product AND t.seller = f.seller AND t.obs_date > f.obs_date AND t.obs_date <= f.obs_date + 7
  GROUP BY f.product, f.seller, f.obs_date, f.rises
)
SELECT seller, COUNT(*) AS n_faced, COUNT(*) FILTER (WHERE answer = rises) AS n_followed,
       COUNT(*) FILTER (WHERE answer <> rises) AS n_opposed,
       AVG(CASE WHEN answer = rises THEN answered - obs_date END) AS mean_days
FROM a GROUP BY seller
