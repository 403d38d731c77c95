-- uses: order_records
SELECT * EXCLUDE (source_file, row_seq)
FROM (
    SELECT DISTINCT ON (client_id, order_id) * FROM order_records
    ORDER BY loaded_at, source_file, row_seq
)
WHERE order_date IS NOT NULL AND customer_id <> ''
