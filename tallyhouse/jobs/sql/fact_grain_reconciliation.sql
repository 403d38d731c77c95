-- uses: fact_orders, fact_transactions
SELECT client_key, transaction_id, header_rows, line_amount, header_amount, payment_amount,
       line_amount <> header_amount AS totals_differ,
       ifnull(line_amount <> payment_amount, false) AS payment_differs
FROM (
    SELECT client_key, transaction_id, sum(line_total) AS line_amount FROM fact_orders GROUP BY ALL
) JOIN (
    SELECT client_key, transaction_id, count(*) AS header_rows,
           sum(total_line_amount) AS header_amount, max(payment_amount) AS payment_amount
    FROM fact_transactions
    GROUP BY ALL
) USING (client_key, transaction_id)
WHERE totals_differ OR payment_differs OR header_rows > 1
