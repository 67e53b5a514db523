-- Price position from the cleaned, cent-rounded stored offers.
WITH d AS (SELECT DISTINCT * FROM raw_offers),
p AS (
  SELECT *,
         regexp_replace(replace(replace(replace(price_text, '€', ''), '$', ''), ',', ''), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS pt,
         regexp_full_match(replace(replace(replace(price_text, '€', ''), '$', ''), ',', ''), '[ \t\n\r\f\x0B]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0B]*') AS pok,
         NULLIF(regexp_extract(price_text, '([0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2})', 1), '') AS de
  FROM d
), typed AS (
  SELECT offer_id, run_date, product,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END
           AS obs_date,
         seller,
         CASE WHEN pok AND NOT isinf(TRY_CAST(pt AS DOUBLE)) THEN TRY_CAST(pt AS DOUBLE) END AS price,
         CAST(replace(replace(de, '.', ''), ',', '.') AS DOUBLE) AS price_de,
         source_order, input_seq, row_order, price_text, date_text
  FROM p
), norm AS (
  SELECT offer_id, run_date, product, obs_date, seller, price, source_order, input_seq, row_order
  FROM typed WHERE price IS NOT NULL AND obs_date IS NOT NULL
), obs AS (SELECT obs_date, seller, CAST(TRY_CAST(round_even(price * 100, 0) / 100 AS DECIMAL(18,2)) * 100 AS BIGINT) AS cents FROM norm WHERE TRY_CAST(round_even(price * 100, 0) / 100 AS DECIMAL(18,2)) IS NOT NULL), sel AS (
  SELECT obs_date, seller, (seller IS NOT DISTINCT FROM 'Our company') AS mine,
         SUM(cents) AS s, COUNT(*) AS n, MIN(cents) AS lo
  FROM obs GROUP BY obs_date, seller
), own AS (SELECT obs_date, s, n FROM sel WHERE mine),
day AS (
  SELECT own.obs_date, own.s AS os, own.n AS onum,
         (SELECT CAST(MIN(lo) AS DOUBLE) / 100.0 FROM sel x WHERE x.obs_date = own.obs_date AND NOT x.mine) AS min_market_price,
         (SELECT SUM(s) FROM sel x WHERE x.obs_date = own.obs_date AND NOT x.mine) AS ms,
         (SELECT SUM(n) FROM sel x WHERE x.obs_date = own.obs_date AND NOT x.mine) AS mn,
         (SELECT COUNT(*) FROM sel x WHERE x.obs_date = own.obs_date AND x.seller IS NOT NULL
            AND x.s * own.n < own.s * x.n) AS below
  FROM own
), rr AS (SELECT *, ((ms % mn) + mn) % mn AS mrem, ((os % onum) + onum) % onum AS orem FROM day),
qq AS (SELECT *, (ms - mrem) // mn AS mq, (os - orem) // onum AS oq FROM rr)
SELECT obs_date, min_market_price, CAST(mq + CASE WHEN 2 * mrem > mn THEN 1 WHEN 2 * mrem = mn THEN ((mq % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0 AS avg_market_price,
       CAST(oq + CASE WHEN 2 * orem > onum THEN 1 WHEN 2 * orem = onum THEN ((oq % 2) + 2) % 2 ELSE 0 END AS DOUBLE) / 100.0 AS our_price, CAST(1 + below AS INTEGER) AS our_rank
FROM qq
