-- Mean competitor price per day, exact, rounded to cents with halves to even.
WITH t AS (
  SELECT obs_date, SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n
  FROM (SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history WHERE price IS NOT NULL)
  WHERE seller IS DISTINCT FROM 'Our company'
  GROUP BY obs_date
), r AS (SELECT obs_date, n, ((s % n) + n) % n AS rem, s FROM t),
q AS (SELECT obs_date, n, rem, (s - rem) // n AS q FROM r)
SELECT obs_date,
       CAST(q + CASE WHEN 2 * rem > n THEN 1 WHEN 2 * rem = n THEN ((q % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0
         AS avg_market_price
FROM q
