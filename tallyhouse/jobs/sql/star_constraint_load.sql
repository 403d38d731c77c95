-- uses: dim_customer, dim_product, fact_order_summary, fact_lines_flagged
WITH customers AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'not_null'
        WHEN length(customer_id) > 50 OR greatest(length(full_name), length(email)) > 200
          OR greatest(length(first_name), length(last_name), length(signup_source)) > 100
            THEN 'too_long'
        -- Staging leaves one member per id, so only the unknown member can be in another's way.
        WHEN customer_id = 'UNKNOWN' AND client_key = 1 AND customer_key > 0 THEN 'unique'
    END AS violation
    FROM dim_customer
), products AS (
    SELECT *, CASE
        WHEN sku IS NULL THEN 'not_null'
        WHEN length(sku) > 50 OR length(product_name) > 200 OR length(category) > 100
          OR length(currency) > 10 THEN 'too_long'
        WHEN sku = 'UNKNOWN' AND client_key = 1 AND product_key > 0 THEN 'unique'
    END AS violation
    FROM dim_product
), judged_orders AS (
    SELECT *, CASE
        WHEN length(order_id) > 50 OR length(source_file) > 200 THEN 'too_long'
        WHEN greatest(abs(total_amount), abs(payment_amount)) >= 1000000000000 THEN 'bad_type'
        WHEN customer_key IN (SELECT customer_key FROM customers WHERE violation IS NOT NULL)
            THEN 'foreign_key'
    END AS violation
    FROM fact_order_summary
), lines AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'not_null'
        WHEN greatest(length(transaction_id), length(order_id)) > 50 OR length(source_file) > 200
            THEN 'too_long'
        WHEN abs(line_total) >= 1000000000000 THEN 'bad_type'
        WHEN customer_key IN (SELECT customer_key FROM customers WHERE violation IS NOT NULL)
          OR product_key IN (SELECT product_key FROM products WHERE violation IS NOT NULL)
          OR NOT EXISTS (FROM judged_orders o WHERE o.violation IS NULL
                         AND o.client_id = l.client_id AND o.order_id = l.order_id)
            THEN 'foreign_key'
    END AS violation
    FROM fact_lines_flagged l
)
FROM (
    SELECT 'dim_customer' AS model, client_key, customer_id AS natural_key, violation FROM customers
    UNION ALL SELECT 'dim_product', client_key, sku, violation FROM products
    UNION ALL SELECT 'fact_order_summary', if(client_id = 'A', 1, 3), order_id, violation
              FROM judged_orders
    UNION ALL SELECT 'fact_lines_flagged', if(client_id = 'A', 1, 3), transaction_id, violation
              FROM lines
)
WHERE violation IS NOT NULL
