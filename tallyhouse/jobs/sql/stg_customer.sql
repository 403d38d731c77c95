-- uses: customer_records
SELECT DISTINCT ON (client_id, customer_id) * EXCLUDE (source_file, row_seq)
FROM customer_records
ORDER BY loaded_at, source_file, row_seq
