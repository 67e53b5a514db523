-- Requests paired with the latest response per key and run date.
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
)
SELECT run_date, site, input_seq, request_key, response_id, status, body, error FROM attached
