-- Seller values as stored, null included, with row counts and the own flag.
SELECT seller, (seller IS NOT DISTINCT FROM 'Our company') AS is_own, COUNT(*) AS n_rows
FROM price_history GROUP BY seller
