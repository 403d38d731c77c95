-- uses: keyed_lines, dated_orders
SELECT transaction_id, order_id, client_key, ifnull(customer_key, -1) AS customer_key,
       ifnull(product_key, -1) AS product_key, ifnull(date_key, -1) AS date_key,
       ifnull(list_position(['BankTransfer', 'CreditCard', 'PayPal'], payment_method), 4)::BIGINT
           AS payment_type_key,
       abs(quantity) AS quantity, abs(unit_price) AS unit_price,
       ifnull(abs(signed_total), 0) AS line_total, abs(payment_amount) AS payment_amount,
       ifnull(payment_method, 'Unknown') AS payment_method, sku, l.customer_id, first_name,
       last_name, email, l.customer_key IS NULL AS unmatched_customer,
       l.product_key IS NULL AS unmatched_product, o.date_key IS NULL AS unmatched_date,
       source_file, txn_pos, item_pos, l.loaded_at
FROM keyed_lines l LEFT JOIN dated_orders o USING (client_id, order_id)
WHERE NOT is_duplicate
