-- Days since the earliest observation date of the whole feed.
SELECT DISTINCT obs_id, obs_date,
       CAST(obs_date - (SELECT MIN(obs_date) FROM price_history) AS INTEGER) AS day_index
FROM price_history
