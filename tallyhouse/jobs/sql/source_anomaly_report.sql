-- uses: customer_records, order_records, product_records, payment_records
WITH records AS (
    SELECT client_id, 'customers' AS kind, customer_id AS key,
           [if(is_email_valid, NULL, 'invalid_email')] AS anomalies
    FROM customer_records
    UNION ALL
    SELECT client_id, 'orders', order_id,
           [if(order_date IS NULL, 'missing_date', NULL),
            if(customer_id <> '' AND NOT EXISTS (
                   FROM customer_records c
                   WHERE c.client_id = o.client_id AND c.customer_id = o.customer_id),
               'unknown_customer', NULL)]
    FROM order_records o
    UNION ALL
    SELECT client_id, 'products', sku, [if(unit_price > 0, NULL, 'invalid_price')]
    FROM product_records
    UNION ALL
    SELECT client_id, 'payments', payment_id,
           [if(has_negative_amt, 'negative_amount', NULL),
            if(order_id <> '' AND NOT EXISTS (
                   FROM order_records o WHERE o.client_id = 'C' AND o.order_id = p.order_id),
               'unknown_order', NULL)]
    FROM payment_records p
), marked AS (
    SELECT 'client_' || lower(client_id) || '_' || kind AS source_table,
           list_append(anomalies,
                       CASE WHEN ifnull(key, '') = '' THEN 'blank_key'
                            WHEN row_number() OVER (PARTITION BY client_id, kind, key) > 1
                            THEN 'duplicate_key' END) AS anomalies
    FROM records
), applicable AS (
    SELECT source_table, unnest(['blank_key', 'duplicate_key'] || further) AS anomaly
    FROM (VALUES ('client_a_customers', ['invalid_email']),
                 ('client_c_customers', ['invalid_email']),
                 ('client_a_orders', ['missing_date', 'unknown_customer']),
                 ('client_c_orders', ['missing_date', 'unknown_customer']),
                 ('client_a_products', ['invalid_price']),
                 ('client_c_products', ['invalid_price']),
                 ('client_c_payments', ['negative_amount', 'unknown_order'])
         ) t(source_table, further)
)
SELECT source_table, anomaly, count(*) FILTER (list_contains(anomalies, anomaly)) AS record_count,
       count(anomalies) AS total_records
FROM applicable LEFT JOIN marked USING (source_table)
GROUP BY ALL
