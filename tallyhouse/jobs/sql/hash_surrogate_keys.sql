SELECT client_id, source_file, row_seq,
       md5(array_to_string([ifnull(field, '_surrogate_key_null_') FOR field IN fields], '-'))
           AS surrogate_key,
       md5(array_to_string([ifnull(field, '') FOR field IN fields], '-')) AS legacy_key
FROM (
    SELECT 'A' AS client_id, source_file, row_seq,
           ['A', order_id, customer_id, order_date] AS fields
    FROM client_a_orders
    UNION ALL
    SELECT 'C', source_file, row_seq, ['C', order_id, customer_id, order_date] FROM client_c_orders
)
