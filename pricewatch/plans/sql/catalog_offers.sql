-- Comparison-site offer if priced, then always our own offer.
WITH clean AS (
  SELECT input_seq, product, listing_url, own_price FROM catalog
  WHERE product IS NOT NULL AND listing_url IS NOT NULL AND own_price IS NOT NULL AND NOT isnan(own_price)
), req AS (
  SELECT 'search' AS site, input_seq, 'site:pricefinder.example ' || product AS request_key FROM clean
  UNION ALL
  SELECT site, input_seq, url FROM listing_urls WHERE site IN ('shop_a', 'shop_b')
), latest AS (
  SELECT site, request_key, fetch_date,
         arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM responses GROUP BY site, request_key, fetch_date
), chosen AS (
  SELECT r.* FROM responses r JOIN latest USING (response_id)
), attached AS (
  SELECT c.fetch_date AS run_date, q.site, q.input_seq, q.request_key, c.response_id, c.status, c.body, c.error
  FROM req q JOIN chosen c ON c.site = q.site AND c.request_key = q.request_key
), tagged AS (
  SELECT *, CASE WHEN status IS NULL OR body IS NULL THEN 'transport'
                 WHEN site = 'search' AND status <> 200 THEN 'http_status'
                 WHEN site = 'search' AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 'bad_json'
            END AS reason
  FROM attached
), s AS (
  SELECT t.run_date, t.input_seq, cl.product, cl.own_price, t.body,
         CASE WHEN json_valid(t.body) AND json_type(CASE WHEN json_valid(t.body) THEN t.body ELSE '{}' END, '$.organic_results') = 'ARRAY' THEN json_extract(t.body, '$.organic_results') END AS res
  FROM tagged t JOIN clean cl USING (input_seq)
  WHERE t.site = 'search' AND t.reason IS NULL
), el AS (
  SELECT run_date, input_seq, i,
         CASE WHEN json_type(res, '$[' || i || '].link') = 'VARCHAR' THEN json_extract_string(res, '$[' || i || '].link') ELSE '' END AS link,
         CASE WHEN json_type(res, '$[' || i || '].snippet') = 'VARCHAR' THEN json_extract_string(res, '$[' || i || '].snippet') ELSE '' END AS snippet
  FROM (SELECT run_date, input_seq, res, unnest(range(CAST(coalesce(json_array_length(res), 0) AS BIGINT))) AS i FROM s)
), firsts AS (
  SELECT run_date, input_seq, arg_min(snippet, i) AS snippet
  FROM el WHERE contains(link, 'pricefinder.example') AND contains(snippet, '€')
  GROUP BY run_date, input_seq
), priced AS (
  SELECT s.run_date, s.input_seq, s.product, s.own_price,
         CAST(replace(replace(NULLIF(regexp_extract(f.snippet, '([0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2})', 1), ''), '.', ''), ',', '.') AS DOUBLE) AS price
  FROM s LEFT JOIN firsts f USING (run_date, input_seq)
)
SELECT run_date, input_seq, 0 AS row_order, product, 'Preisportal marketplace' AS seller, price, 2 AS source_order
FROM priced WHERE price IS NOT NULL
UNION ALL
SELECT run_date, input_seq, 1, product, 'Our company', own_price, 2 FROM priced
