WITH records AS (
    SELECT 'client_a_customers' AS source_table, to_json(t) AS record FROM client_a_customers t
    UNION ALL SELECT 'client_c_customers', to_json(t) FROM client_c_customers t
    UNION ALL SELECT 'client_a_orders', to_json(t) FROM client_a_orders t
    UNION ALL SELECT 'client_c_orders', to_json(t) FROM client_c_orders t
    UNION ALL SELECT 'client_a_products', to_json(t) FROM client_a_products t
    UNION ALL SELECT 'client_c_products', to_json(t) FROM client_c_products t
    UNION ALL SELECT 'client_c_payments', to_json(t) FROM client_c_payments t
), cells AS (
    SELECT *, trim(record ->> json_keys(record)[1], ' ') AS natural_key,
           unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS place
    FROM records
), differing AS (
    SELECT source_table, natural_key, name, place, count(*) AS record_count
    FROM cells
    WHERE natural_key <> '' AND name NOT IN ('source_file', 'loaded_at', 'row_seq')
    GROUP BY ALL
    HAVING count(DISTINCT [trim(record ->> name, ' ')]) > 1
)
SELECT source_table, natural_key, record_count,
       string_agg(name, '|' ORDER BY place) AS differing_columns
FROM differing
GROUP BY ALL
