SELECT customer_id, any_value(channel) AS constant_value, count(*) AS row_count
FROM client_a_orders
GROUP BY ALL
HAVING count(DISTINCT channel) = 1
