-- Lowest competitor price next to our rounded mean, for days with both sides.
WITH obs AS (
  SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history WHERE price IS NOT NULL
), mk AS (
  SELECT obs_date, CAST(MIN(price) AS DOUBLE) AS min_market_price
  FROM obs WHERE seller IS DISTINCT FROM 'Our company' GROUP BY obs_date
), t AS (
  SELECT obs_date, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM obs WHERE seller = 'Our company' GROUP BY obs_date
), r AS (SELECT obs_date, n, ((s % n) + n) % n AS rem, s FROM t),
q AS (SELECT obs_date, n, rem, (s - rem) // n AS q FROM r),
own AS (
  SELECT obs_date,
         CAST(q + CASE WHEN 2 * rem > n THEN 1 WHEN 2 * rem = n THEN ((q % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0
           AS our_price
  FROM q
)
SELECT mk.obs_date, mk.min_market_price, own.our_price FROM mk JOIN own USING (obs_date)
