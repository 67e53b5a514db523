-- Shop page titles with the longest catalog name that equals them or their text before a comma.
WITH t AS (
  SELECT TRIM(REGEXP_REPLACE(product, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title,
         COUNT(DISTINCT offer_id) AS n_offers, MAX(run_date) AS last_run_date
  FROM raw_offers WHERE source_order IN (0, 1) GROUP BY 1
), c AS (
  SELECT DISTINCT TRIM(REGEXP_REPLACE(product, '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name
  FROM catalog
), k AS (
  SELECT t.title, c.name FROM t JOIN c
    ON c.name = t.title OR (STARTS_WITH(t.title, c.name) AND LTRIM(SUBSTR(t.title, LENGTH(c.name) + 1))[1] = ',')
  WHERE c.name <> ''
)
SELECT t.title, (SELECT ARG_MAX(name, LENGTH(name)) FROM k WHERE k.title = t.title) AS product, n_offers, last_run_date
FROM t WHERE t.title <> '' AND t.title <> 'N/A'
