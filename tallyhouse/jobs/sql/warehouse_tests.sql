-- uses: dim_customer, dim_product, dim_date, fact_orders, fact_transactions
WITH cells AS MATERIALIZED (
    SELECT model, unnest(json_keys(line)) AS column_name, line ->> column_name AS value
    FROM (
        SELECT 'dim_customer' AS model, to_json(t) AS line FROM dim_customer t
        UNION ALL SELECT 'dim_product', to_json(t) FROM dim_product t
        UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date t
        UNION ALL SELECT 'fact_orders', to_json(t) FROM fact_orders t
        UNION ALL SELECT 'fact_transactions', to_json(t) FROM fact_transactions t
        UNION ALL SELECT 'dim_client', to_json(t)
                  FROM (VALUES (1, 'A'), (2, 'B'), (3, 'C')) t(client_key, client_id)
        UNION ALL SELECT 'dim_payment_type', to_json(t)
                  FROM (VALUES (1, 'BankTransfer'), (2, 'CreditCard'), (3, 'PayPal'),
                               (4, 'Unknown')) t(payment_type_key, payment_method)
    )
), declared AS (
    SELECT model, column_name, unnest(tests) AS test_name, parent
    FROM (VALUES
        ('dim_client', 'client_key', ['unique', 'not_null'], NULL),
        ('dim_client', 'client_id', ['unique', 'not_null'], NULL),
        ('dim_customer', 'customer_key', ['unique', 'not_null'], NULL),
        ('dim_customer', 'customer_id', ['not_null'], NULL),
        ('dim_customer', 'client_key', ['not_null', 'relationships'], 'dim_client'),
        ('dim_customer', 'loyalty_tier', ['accepted_values'], NULL),
        ('dim_product', 'product_key', ['unique', 'not_null'], NULL),
        ('dim_product', 'sku', ['not_null'], NULL),
        ('dim_product', 'client_key', ['not_null', 'relationships'], 'dim_client'),
        ('dim_date', 'date_key', ['unique', 'not_null'], NULL),
        ('dim_date', 'full_date', ['unique'], NULL),
        ('dim_payment_type', 'payment_type_key', ['unique', 'not_null'], NULL),
        ('dim_payment_type', 'payment_method', ['unique', 'not_null'], NULL),
        ('fact_orders', 'transaction_id', ['not_null'], NULL),
        ('fact_orders', 'client_key', ['not_null', 'relationships'], 'dim_client'),
        ('fact_orders', 'customer_key', ['relationships'], 'dim_customer'),
        ('fact_orders', 'product_key', ['relationships'], 'dim_product'),
        ('fact_orders', 'date_key', ['relationships'], 'dim_date'),
        ('fact_orders', 'payment_type_key', ['relationships'], 'dim_payment_type'),
        ('fact_transactions', 'transaction_id', ['unique', 'not_null'], NULL),
        ('fact_transactions', 'order_id', ['relationships'], 'fact_orders'),
        ('fact_transactions', 'client_key', ['not_null', 'relationships'], 'dim_client'),
        ('fact_transactions', 'customer_key', ['relationships'], 'dim_customer'),
        ('fact_transactions', 'date_key', ['relationships'], 'dim_date'),
        ('fact_transactions', 'payment_type_key', ['relationships'], 'dim_payment_type')
    ) t(model, column_name, tests, parent)
), counts AS (
    SELECT model, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT d.model, d.column_name, test_name,
       ifnull(sum(CASE WHEN c.value IS NULL THEN if(test_name = 'not_null', c.n, 0)
                       WHEN test_name = 'unique' THEN (c.n > 1)::INT
                       WHEN test_name = 'relationships' AND p.n IS NULL THEN c.n
                       WHEN test_name = 'accepted_values' THEN
                           (c.value NOT IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE', 'UNKNOWN'))::INT
                  END), 0)::BIGINT AS failures,
       if(failures = 0, 'pass', 'error') AS status
FROM declared d
LEFT JOIN counts c ON c.model = d.model AND c.column_name = d.column_name
LEFT JOIN counts p ON p.model = d.parent AND p.column_name = d.column_name AND p.value = c.value
GROUP BY d.model, d.column_name, test_name
