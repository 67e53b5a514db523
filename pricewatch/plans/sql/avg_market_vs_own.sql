-- Mean competitor price next to our mean, both rounded to cents, for days with both sides.
WITH obs AS (
  SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history WHERE price IS NOT NULL
), t AS (
  SELECT obs_date, (seller IS NOT DISTINCT FROM 'Our company') AS mine,
         SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM obs GROUP BY ALL
), r AS (SELECT obs_date, mine, n, ((s % n) + n) % n AS rem, s FROM t),
q AS (SELECT obs_date, mine, n, rem, (s - rem) // n AS q FROM r),
m AS (
  SELECT obs_date, mine,
         CAST(q + CASE WHEN 2 * rem > n THEN 1 WHEN 2 * rem = n THEN ((q % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0 AS v
  FROM q
)
SELECT a.obs_date, a.v AS avg_market_price, b.v AS our_price
FROM m a JOIN m b ON a.obs_date = b.obs_date AND NOT a.mine AND b.mine
