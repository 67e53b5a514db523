-- Drifted offers with our last-day prices cut by 15 percent.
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
), drift AS (
  SELECT offer_id, day AS obs_date, CAST(day - DATE '2026-01-06' AS INTEGER) AS day_index, product, seller,
         round_even(price * (1 + 0.002 * CAST(day - DATE '2026-01-06' AS INTEGER)) * 100, 0) / 100 AS price
  FROM norm CROSS JOIN (SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-01-06', DATE '2026-01-27', INTERVAL 1 DAY)) cal
), marked AS (
  SELECT offer_id, obs_date, product, seller,
         CASE WHEN obs_date = (SELECT MAX(obs_date) FROM drift) AND seller = 'Our company'
              THEN round_even(price * 0.85 * 100, 0) / 100 ELSE price END AS price
  FROM drift
)
SELECT * FROM marked
