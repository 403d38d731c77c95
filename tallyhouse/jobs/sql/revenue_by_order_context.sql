-- uses: checked_lines, order_records
SELECT l.client_id, channel AS order_channel, order_status,
       list_position(['BankTransfer', 'CreditCard', 'PayPal', 'Unknown'], payment_method)::BIGINT
           AS payment_type_key,
       count(*) AS line_count, count(DISTINCT o.order_id) AS order_count,
       sum(signed_total) AS revenue
FROM checked_lines l
LEFT JOIN (
    SELECT DISTINCT ON (client_id, order_id) * FROM order_records
    WHERE order_id <> ''
    ORDER BY loaded_at, source_file, row_seq
) o ON o.client_id = l.client_id AND o.order_id = l.order_id
WHERE NOT (is_duplicate OR has_negative_amt OR has_missing_sku)
GROUP BY ALL
