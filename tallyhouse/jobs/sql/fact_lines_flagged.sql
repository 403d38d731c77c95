-- uses: checked_lines
SELECT client_id, source_file, txn_pos, item_pos, transaction_id, order_id, customer_key,
       product_key, date_key, quantity, unit_price, signed_total AS line_total, payment_amount,
       is_duplicate, has_negative_qty, has_negative_amt, has_missing_date, has_invalid_ref,
       has_missing_sku,
       nullif(concat_ws('|', if(is_duplicate, 'is_duplicate', NULL),
                        if(has_negative_qty, 'has_negative_qty', NULL),
                        if(has_negative_amt, 'has_negative_amt', NULL),
                        if(has_missing_date, 'has_missing_date', NULL),
                        if(has_invalid_ref, 'has_invalid_ref', NULL),
                        if(has_missing_sku, 'has_missing_sku', NULL)), '') AS anomaly_notes
FROM checked_lines
