-- The stored offers as they read back from CSV: empty strings become null.
SELECT offer_id, run_date, NULLIF(product, '') AS product, NULLIF(date_text, '') AS date_text,
       NULLIF(seller, '') AS seller, NULLIF(price_text, '') AS price_text, source_order, input_seq, row_order
FROM raw_offers
