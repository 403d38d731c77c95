-- uses: stg_transactions, stg_orders, order_records
SELECT client_id, source_file, txn_pos, item_pos, transaction_id, order_id,
       CASE WHEN ifnull(trim(order_id, ' '), '') = '' THEN 'no_order_id'
            WHEN EXISTS (FROM order_records r
                         WHERE r.client_id = l.client_id AND r.order_id = l.order_id)
            THEN 'order_rejected' ELSE 'order_unknown' END AS reason
FROM stg_transactions l ANTI JOIN stg_orders USING (client_id, order_id)
