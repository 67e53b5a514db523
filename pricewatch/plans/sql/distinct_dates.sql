-- Observation dates with stored rows, distinct products and distinct non-null sellers.
SELECT obs_date, COUNT(*) AS n_rows, COUNT(DISTINCT product) AS n_products, COUNT(DISTINCT seller) AS n_sellers
FROM price_history GROUP BY obs_date
