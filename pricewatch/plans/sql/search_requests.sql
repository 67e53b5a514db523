-- One search request per usable catalog entry.
WITH clean AS (
  SELECT input_seq, product, listing_url, own_price FROM catalog
  WHERE product IS NOT NULL AND listing_url IS NOT NULL AND own_price IS NOT NULL AND NOT isnan(own_price)
)
SELECT input_seq, product, 'site:pricefinder.example ' || product AS request_key, 'google' AS engine, 'de' AS language, 'de' AS country FROM clean
