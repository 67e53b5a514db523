-- Gapless numbering per run in stored source order.
SELECT run_date, offer_id,
       ROW_NUMBER() OVER (PARTITION BY run_date ORDER BY source_order, input_seq, row_order, offer_id) AS run_seq
FROM (SELECT DISTINCT offer_id, run_date, source_order, input_seq, row_order FROM raw_offers)
