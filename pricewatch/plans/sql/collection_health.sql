-- Per run date and site: attempts, keys, usable, transport and HTTP failures, retries.
WITH latest AS (
  SELECT site, request_key, fetch_date,
         arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM responses GROUP BY site, request_key, fetch_date
), chosen AS (
  SELECT r.* FROM responses r JOIN latest USING (response_id)
), keys AS (
  SELECT fetch_date, site, request_key, COUNT(*) AS n FROM responses GROUP BY ALL
)
SELECT k.fetch_date, k.site, SUM(k.n) AS n_attempts, COUNT(*) AS n_keys,
       COUNT(*) FILTER (WHERE CASE WHEN c.site = 'search'
                                   THEN c.status = 200 AND CASE WHEN json_valid(c.body) THEN json_type(c.body) = 'OBJECT' ELSE false END
                                   ELSE c.status IS NOT NULL AND c.body IS NOT NULL END) AS n_usable,
       COUNT(*) FILTER (WHERE c.status IS NULL OR c.body IS NULL) AS n_transport,
       COUNT(*) FILTER (WHERE c.status IS NOT NULL AND c.status <> 200) AS n_http_error,
       COUNT(*) FILTER (WHERE k.n > 1) AS n_retried
FROM keys k JOIN chosen c ON c.site = k.site AND c.request_key = k.request_key AND c.fetch_date = k.fetch_date
GROUP BY k.fetch_date, k.site
