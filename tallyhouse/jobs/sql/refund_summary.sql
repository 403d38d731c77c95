-- uses: fact_payments, stg_orders
SELECT *, settled_amount - refunded_amount AS net_amount,
       refunded_amount::DOUBLE / nullif(settled_amount, 0) AS refund_rate
FROM (
    SELECT client_key, date_trunc('month', order_date)::DATE AS month_start,
           ['BankTransfer', 'CreditCard', 'PayPal', 'Unknown'][payment_type_key] AS payment_method,
           count(*) FILTER (is_refund) AS refund_count,
           ifnull(sum(amount) FILTER (upper(status) = 'SETTLED'), 0) AS settled_amount,
           ifnull(sum(abs(amount)) FILTER (is_refund), 0) AS refunded_amount
    FROM fact_payments LEFT JOIN (FROM stg_orders WHERE client_id = 'C') USING (order_id)
    GROUP BY ALL
)
