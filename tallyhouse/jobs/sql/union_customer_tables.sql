SELECT * EXCLUDE (source_file, row_seq) REPLACE (loaded_at::DATE AS loaded_at)
FROM (
    SELECT 'client_a_customers' AS source_relation, * FROM client_a_customers
    UNION ALL BY NAME
    SELECT 'client_c_customers' AS source_relation, * FROM client_c_customers
)
WHERE customer_id IS NOT NULL
