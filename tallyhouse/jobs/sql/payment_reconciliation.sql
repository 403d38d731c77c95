-- uses: stg_transactions, stg_payments
SELECT order_id, ifnull(sum(sold), 0)::DECIMAL(38, 2) AS line_amount,
       ifnull(sum(amount) FILTER (upper(status) = 'SETTLED'), 0) AS settled_amount,
       ifnull(sum(abs(amount)) FILTER (upper(status) = 'REFUNDED'), 0) AS refunded_amount,
       count(is_payment) AS payment_count,
       CASE WHEN payment_count = count(*) THEN 'no_lines' WHEN payment_count = 0 THEN 'no_payment'
            WHEN settled_amount = line_amount THEN 'matched'
            WHEN settled_amount < line_amount THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM (
    SELECT order_id, abs(quantity::DECIMAL(20, 0) * unit_price) AS sold
    FROM stg_transactions
    WHERE client_id = 'C'
    UNION ALL BY NAME
    SELECT order_id, amount, status, true AS is_payment FROM stg_payments
)
WHERE trim(order_id, ' ') <> ''
GROUP BY order_id
