-- uses: stg_customer, stg_orders, stg_products, stg_payments, stg_transactions
-- uses: dim_customer, dim_product, calendar_days, fact_orders, fact_transactions
-- The rows, amounts and unmatched rows of the twelve core models.
SELECT 'fact_orders' AS model, 'fact' AS layer, count(*) AS row_count,
       ifnull(sum(line_total), 0) AS amount_total,
       count(*) FILTER (-1 IN (customer_key, product_key, date_key)) AS unmatched_rows
FROM fact_orders
UNION ALL
SELECT 'fact_transactions', 'fact', count(*), ifnull(sum(total_line_amount), 0),
       count(*) FILTER (-1 IN (customer_key, date_key))
FROM fact_transactions
UNION ALL SELECT 'stg_payments', 'staging', count(*), ifnull(sum(amount), 0), NULL FROM stg_payments
UNION ALL SELECT 'stg_customer', 'staging', count(*), NULL, NULL FROM stg_customer
UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL, NULL FROM stg_orders
UNION ALL SELECT 'stg_products', 'staging', count(*), NULL, NULL FROM stg_products
UNION ALL SELECT 'stg_transactions', 'staging', count(*), NULL, NULL FROM stg_transactions
UNION ALL SELECT 'dim_customer', 'dimension', count(*), NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', 'dimension', count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_date', 'dimension', count(*) + 1, NULL, NULL FROM calendar_days
UNION ALL SELECT 'dim_client', 'dimension', 3, NULL, NULL
UNION ALL SELECT 'dim_payment_type', 'dimension', 4, NULL, NULL
