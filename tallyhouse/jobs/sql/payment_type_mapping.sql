-- uses: stg_transactions, stg_payments
WITH methods AS (
    SELECT ifnull(payment_method, 'Unknown') AS payment_method, 'line' AS origin
    FROM stg_transactions
    UNION ALL
    SELECT ifnull(payment_method, 'Unknown'), 'payment' FROM stg_payments
    UNION ALL
    SELECT unnest(['BankTransfer', 'CreditCard', 'PayPal', 'Unknown']), 'dimension'
)
SELECT payment_method,
       ifnull(list_position(['BankTransfer', 'CreditCard', 'PayPal'], payment_method), 4)::BIGINT
           AS payment_type_key,
       bool_and(origin <> 'dimension') AS is_new, count(*) FILTER (origin = 'line') AS line_count,
       count(*) FILTER (origin = 'payment') AS payment_count
FROM methods
GROUP BY payment_method
