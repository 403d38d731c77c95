-- uses: payment_records
SELECT DISTINCT ON (payment_id) client_id, payment_id, order_id, payment_method, amount, currency,
       status, has_negative_amt, loaded_at
FROM payment_records
ORDER BY loaded_at, source_file, row_seq
