-- Per product and day: seller count, cheapest competitor mean, our mean and our rank.
WITH m AS (
  SELECT product, obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
), o AS (SELECT * FROM m WHERE seller = 'Our company')
SELECT m.product, m.obs_date, COUNT(*) AS n_sellers,
       MIN(CAST(m.s AS DOUBLE) / (CAST(m.n AS DOUBLE) * 100.0)) FILTER (WHERE m.seller <> 'Our company')
         AS min_competitor_mean,
       ANY_VALUE(CAST(o.s AS DOUBLE) / (CAST(o.n AS DOUBLE) * 100.0)) AS our_mean,
       CASE WHEN ANY_VALUE(o.s) IS NULL THEN NULL
            ELSE CAST(1 + COUNT(*) FILTER (WHERE m.s * o.n < o.s * m.n) AS INTEGER) END AS our_rank
FROM m LEFT JOIN o ON o.product = m.product AND o.obs_date = m.obs_date
GROUP BY m.product, m.obs_date
