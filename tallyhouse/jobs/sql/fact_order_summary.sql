-- uses: fact_lines_flagged, order_records, dim_customer, calendar_days
WITH transactions AS (
    SELECT client_id, order_id, count(*) AS items, sum(line_total) AS amount,
           max(payment_amount) AS payment
    FROM fact_lines_flagged
    WHERE NOT is_duplicate
    GROUP BY client_id, order_id, transaction_id
), totals AS (
    SELECT client_id, order_id, sum(items) AS items, sum(amount) AS amount, sum(payment) AS payment
    FROM transactions
    GROUP BY ALL
), flagged AS (
    SELECT client_id, source_file, row_seq, order_id, order_status, customer_key, date_key,
           ifnull(items, 0)::BIGINT AS item_count, amount AS total_amount,
           payment AS payment_amount,
           row_number() OVER (PARTITION BY client_id, order_id
                              ORDER BY loaded_at, source_file, row_seq) > 1 AS is_duplicate,
           ifnull(amount < 0, false) AS has_negative_amt, order_date IS NULL AS has_missing_date,
           customer_key IS NULL AS has_invalid_ref
    FROM (SELECT *, if(client_id = 'A', 1, 3) AS client_key FROM order_records WHERE order_id <> '')
    LEFT JOIN totals USING (client_id, order_id)
    LEFT JOIN (FROM dim_customer WHERE customer_key > 0) USING (client_key, customer_id)
    LEFT JOIN calendar_days ON full_date = order_date
)
SELECT *, nullif(concat_ws('|', if(is_duplicate, 'is_duplicate', NULL),
                           if(has_negative_amt, 'has_negative_amt', NULL),
                           if(has_missing_date, 'has_missing_date', NULL),
                           if(has_invalid_ref, 'has_invalid_ref', NULL)), '') AS anomaly_notes
FROM flagged
