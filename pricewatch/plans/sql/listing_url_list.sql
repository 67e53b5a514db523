-- Shop listing URLs, repeats kept.
SELECT input_seq, site, url FROM listing_urls WHERE site IN ('shop_a', 'shop_b')
