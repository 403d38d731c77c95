-- uses: csv_records, calendar_days, dim_customer_upsert, fact_orders
WITH dates AS (
    SELECT DISTINCT ON (client_key, order_id)
           if(target_table = 'client_a_orders', 1, 3) AS client_key,
           trim(fields[1], ' ') AS order_id, date_key
    FROM csv_records JOIN calendar_days ON full_date::VARCHAR = trim(fields[3], ' ')
    WHERE is_sound AND target_table LIKE '%orders' AND trim(fields[2], ' ') <> ''
    ORDER BY loaded_at, source_file, row_seq
)
SELECT client_key, source_file, txn_pos, item_pos, transaction_id,
       f.customer_key AS old_customer_key,
       coalesce(nullif(f.customer_key, -1), c.customer_key, -1) AS new_customer_key,
       f.date_key AS old_date_key, coalesce(nullif(f.date_key, -1), d.date_key, -1) AS new_date_key
FROM fact_orders f
LEFT JOIN (FROM dim_customer_upsert WHERE customer_key > 0) c USING (client_key, customer_id)
LEFT JOIN dates d USING (client_key, order_id)
WHERE new_customer_key <> old_customer_key OR new_date_key <> old_date_key
