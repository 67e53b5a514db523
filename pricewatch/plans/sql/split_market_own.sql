-- Each observation labelled by exact seller equality; null sellers are market.
SELECT DISTINCT obs_id,
       CASE WHEN seller IS NOT DISTINCT FROM 'Our company' THEN 'own' ELSE 'market' END AS side
FROM price_history
