-- Catalog entries with name, URL and a usable own price.
WITH clean AS (
  SELECT input_seq, product, listing_url, own_price FROM catalog
  WHERE product IS NOT NULL AND listing_url IS NOT NULL AND own_price IS NOT NULL AND NOT isnan(own_price)
)
SELECT * FROM clean
