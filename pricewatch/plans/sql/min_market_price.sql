-- Lowest competitor price per day; null sellers count as market.
SELECT obs_date, CAST(MIN(price) AS DOUBLE) AS min_market_price
FROM (SELECT DISTINCT obs_id, obs_date, seller, price FROM price_history WHERE price IS NOT NULL)
WHERE seller IS DISTINCT FROM 'Our company'
GROUP BY obs_date
