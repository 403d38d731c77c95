-- uses: fact_late_key_repair, keyed_lines
SELECT client_key, l.transaction_id, order_id, customer_id, payment_method, old_customer_key,
       new_customer_key, old_date_key, new_date_key, new_customer_key = -1 AS unmatched_customer,
       new_date_key = -1 AS unmatched_date, count(*) AS item_count,
       abs(ifnull(sum(signed_total * sign(quantity)), 0)) AS total_line_amount
FROM fact_late_key_repair JOIN keyed_lines l USING (client_key, source_file, txn_pos, item_pos)
GROUP BY ALL
