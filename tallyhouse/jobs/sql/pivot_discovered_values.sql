WITH labelled AS (
    SELECT loaded_at::DATE AS load_date,
           'n_' || nullif(trim(category, ' '), '').regexp_replace('[ -]+', '_', 'g')
                       .regexp_replace('\W', '', 'g').lower() AS column_name
    FROM client_a_products
), cells AS (
    SELECT load_date,
           unnest((SELECT list(DISTINCT column_name) FROM labelled WHERE column_name IS NOT NULL))
               AS column_name
    FROM (SELECT DISTINCT load_date FROM labelled)
)
SELECT load_date, column_name, count(labelled.load_date) AS row_count
FROM cells LEFT JOIN labelled USING (load_date, column_name)
GROUP BY ALL
