-- uses: stg_orders, stg_transactions
SELECT client_id, order_id, customer_id, order_date, order_status
FROM stg_orders ANTI JOIN stg_transactions USING (client_id, order_id)
