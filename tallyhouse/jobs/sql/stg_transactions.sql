-- uses: identified_lines
SELECT client_id, transaction_id, customer_id, order_id, sku, abs(quantity) AS quantity, unit_price,
       order_date, first_name, last_name, email, payment_method, payment_amount, source_file,
       txn_pos, item_pos, loaded_at
FROM identified_lines
WHERE NOT is_duplicate
