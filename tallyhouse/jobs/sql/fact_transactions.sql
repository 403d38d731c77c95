-- uses: keyed_lines, dated_orders
SELECT transaction_id, order_id, client_key, ifnull(min(l.customer_key), -1) AS customer_key,
       ifnull(min(o.date_key), -1) AS date_key,
       ifnull(list_position(['BankTransfer', 'CreditCard', 'PayPal'], payment_method), 4)::BIGINT
           AS payment_type_key,
       ifnull(min(o.order_status), 'Unknown') AS order_status,
       ifnull(min(channel), 'Unknown') AS order_channel,
       (order_id IS NOT NULL)::BIGINT AS order_count, count(*) AS item_count,
       try_cast(sum(abs(quantity)) AS BIGINT) AS total_quantity,
       abs(ifnull(sum(signed_total * sign(quantity)), 0)) AS total_line_amount,
       abs(max(l.payment_amount)) AS payment_amount,
       count(l.customer_key) = 0 AS unmatched_customer, count(o.date_key) = 0 AS unmatched_date,
       max(l.source_file) AS source_file, max(l.loaded_at) AS loaded_at
FROM keyed_lines l LEFT JOIN dated_orders o USING (client_id, order_id)
WHERE NOT is_duplicate
GROUP BY client_key, transaction_id, order_id, l.customer_id, payment_method
