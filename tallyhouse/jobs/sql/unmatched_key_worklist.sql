-- uses: fact_orders
SELECT client_key, missing, natural_key, count(*) AS line_count, sum(line_total) AS line_amount,
       min(loaded_at) AS first_loaded_at
FROM (
    SELECT *, 'customer' AS missing, customer_id AS natural_key
    FROM fact_orders WHERE customer_key = -1
    UNION ALL SELECT *, 'product', sku FROM fact_orders WHERE product_key = -1
    UNION ALL SELECT *, 'date', order_id FROM fact_orders WHERE date_key = -1
)
GROUP BY ALL
