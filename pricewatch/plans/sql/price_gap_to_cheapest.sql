-- Our mean against the cheapest competitor mean per product and day, with both present.
WITH m AS (
  SELECT product, obs_date, seller, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, product, obs_date, seller, price FROM price_history
        WHERE price IS NOT NULL AND seller IS NOT NULL)
  GROUP BY product, obs_date, seller
), o AS (SELECT * FROM m WHERE seller = 'Our company'),
g AS (
  SELECT o.product, o.obs_date,
         CAST(o.s AS DOUBLE) / (CAST(o.n AS DOUBLE) * 100.0) AS our_mean,
         MIN(CAST(m.s AS DOUBLE) / (CAST(m.n AS DOUBLE) * 100.0)) FILTER (WHERE m.seller <> 'Our company')
           AS min_competitor_mean,
         CAST(1 + COUNT(*) FILTER (WHERE m.s * o.n < o.s * m.n) AS INTEGER) AS our_rank
  FROM o JOIN m ON m.product = o.product AND m.obs_date = o.obs_date
  GROUP BY o.product, o.obs_date, o.s, o.n
)
SELECT product, obs_date, our_mean, min_competitor_mean, our_mean - min_competitor_mean AS gap,
       CASE WHEN min_competitor_mean <> 0 THEN (our_mean - min_competitor_mean) / min_competitor_mean * 100 END
         AS gap_pct,
       our_rank
FROM g WHERE min_competitor_mean IS NOT NULL
