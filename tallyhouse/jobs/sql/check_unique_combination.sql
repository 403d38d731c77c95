SELECT order_id, customer_id, order_date, count(*) AS row_count
FROM client_a_orders
GROUP BY ALL
HAVING row_count > 1
