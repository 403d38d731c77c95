SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS LAST))::INT AS value_rank,
       customer_id AS column_value, count(*) AS row_count
FROM client_a_orders
WHERE order_status = 'COMPLETED'
GROUP BY customer_id
QUALIFY value_rank <= 20
