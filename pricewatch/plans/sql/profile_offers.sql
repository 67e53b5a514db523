-- One summary row of the feed.
SELECT COUNT(*) AS n_rows,
       COUNT(DISTINCT obs_id) AS n_observations,
       COUNT(DISTINCT obs_date) AS n_dates,
       MIN(obs_date) AS first_date,
       MAX(obs_date) AS last_date,
       COUNT(*) FILTER (WHERE price IS NULL) AS n_null_price,
       COUNT(DISTINCT obs_id) FILTER (WHERE CAST(landed_at AS DATE) - obs_date >= 2) AS n_late
FROM price_history
