FROM (
    SELECT 'a' AS side, order_id, count(*) AS num_rows FROM client_c_orders GROUP BY order_id
    UNION ALL
    SELECT 'b', order_id, count(*) FROM client_c_payments GROUP BY order_id
)
QUALIFY count(*) OVER (PARTITION BY order_id, num_rows) = 1
