-- The price position rows of the five latest days.
WITH obs AS (
  SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history WHERE price IS NOT NULL
), sel AS (
  SELECT obs_date, seller, (seller IS NOT DISTINCT FROM 'Our company') AS mine,
         SUM(CAST(price * 100 AS BIGINT)) AS s, COUNT(*) AS n, MIN(price) AS lo
  FROM obs GROUP BY obs_date, seller
), own AS (SELECT obs_date, s, n FROM sel WHERE mine),
day AS (
  SELECT own.obs_date, own.s AS os, own.n AS onum,
         (SELECT CAST(MIN(lo) AS DOUBLE) FROM sel x WHERE x.obs_date = own.obs_date AND NOT x.mine) AS min_market_price,
         (SELECT SUM(s) FROM sel x WHERE x.obs_date = own.obs_date AND NOT x.mine) AS ms,
         (SELECT SUM(n) FROM sel x WHERE x.obs_date = own.obs_date AND NOT x.mine) AS mn,
         (SELECT COUNT(*) FROM sel x WHERE x.obs_date = own.obs_date AND x.seller IS NOT NULL
            AND x.s * own.n < own.s * x.n) AS below
  FROM own
), rr AS (
  SELECT *, ((ms % mn) + mn) % mn AS mrem, ((os % onum) + onum) % onum AS orem FROM day
), qq AS (
  SELECT *, (ms - mrem) // mn AS mq, (os - orem) // onum AS oq FROM rr
), position AS (
  SELECT obs_date, min_market_price,
         CAST(mq + CASE WHEN 2 * mrem > mn THEN 1 WHEN 2 * mrem = mn THEN ((mq % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0
           AS avg_market_price,
         CAST(oq + CASE WHEN 2 * orem > onum THEN 1 WHEN 2 * orem = onum THEN ((oq % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0
           AS our_price,
         CAST(1 + below AS INTEGER) AS our_rank
  FROM qq
)
SELECT * FROM position WHERE obs_date IN (SELECT obs_date FROM position ORDER BY obs_date DESC LIMIT 5)
