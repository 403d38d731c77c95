-- uses: stg_payments, dated_orders, dim_customer
SELECT payment_id, p.order_id, 3::BIGINT AS client_key, ifnull(customer_key, -1) AS customer_key,
       ifnull(date_key, -1) AS date_key,
       ifnull(list_position(['BankTransfer', 'CreditCard', 'PayPal'], payment_method), 4)::BIGINT
           AS payment_type_key,
       amount, currency, status, ifnull(upper(status) = 'REFUNDED', false) AS is_refund,
       has_negative_amt, o.order_id IS NULL AS unmatched_order
FROM stg_payments p
LEFT JOIN dated_orders o ON o.client_id = 'C' AND o.order_id = p.order_id
LEFT JOIN dim_customer c ON c.client_key = 3 AND c.customer_id = o.customer_id
