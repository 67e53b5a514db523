-- Rank changes of the latest run spread over 21 days, drifted and marked down.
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
), snap AS (SELECT * FROM norm WHERE run_date = (SELECT MAX(run_date) FROM raw_offers)),
drift AS (
  SELECT offer_id, day AS obs_date, product, seller,
         round_even(price * (1 + 0.002 * CAST(day - DATE '2026-01-06' AS INTEGER)) * 100, 0) / 100 AS price
  FROM snap CROSS JOIN (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-01-06', DATE '2026-01-27', INTERVAL 1 DAY)) cal
), marked AS (
  SELECT offer_id, obs_date, product, seller,
         CASE WHEN obs_date = (SELECT MAX(obs_date) FROM drift) AND seller = 'Our company'
              THEN round_even(price * 0.85 * 100, 0) / 100 ELSE price END AS price
  FROM drift
), obs AS (SELECT product, obs_date, seller, CAST(round_even(price * 100, 0) AS BIGINT) AS cents FROM marked), m AS (
  SELECT product, obs_date, seller, SUM(cents) AS s, COUNT(*) AS n
  FROM obs WHERE product IS NOT NULL AND seller IS NOT NULL GROUP BY product, obs_date, seller
), r AS (
  SELECT o.product, o.obs_date, CAST(1 + COUNT(*) FILTER (WHERE x.s * o.n < o.s * x.n) AS INTEGER) AS our_rank
  FROM m o JOIN m x ON x.product = o.product AND x.obs_date = o.obs_date
  WHERE o.seller = 'Our company' GROUP BY o.product, o.obs_date
), l AS (
  SELECT product, obs_date, our_rank, ROW_NUMBER() OVER (PARTITION BY product ORDER BY obs_date DESC) AS rn FROM r
)
SELECT c.product, p.obs_date AS prev_date, p.our_rank AS prev_rank, c.obs_date AS curr_date, c.our_rank AS curr_rank
FROM l c JOIN l p ON p.product = c.product AND c.rn = 1 AND p.rn = 2
WHERE p.our_rank <> c.our_rank
