-- Every raw product record of both clients, cleaned, with the texts that were typed.
SELECT client_id, trim(sku, ' ') AS sku, trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category,
       try_cast(regexp_extract(r.unit_price, '^ *([+-]?[\d.]+([eE][+-]?\d+)?) *$', 1)
                AS DECIMAL(12, 2)) AS unit_price,
       trim(currency, ' ') AS currency,
       CASE WHEN lower(trim(r.is_active, ' ')) IN ('true', '1', 'yes') THEN true
            WHEN lower(trim(r.is_active, ' ')) IN ('false', '0', 'no') THEN false END AS is_active,
       trim(r.unit_price, ' ') AS price_text, trim(r.is_active, ' ') AS active_text,
       loaded_at, source_file, row_seq
FROM (
    SELECT 'A' AS client_id, * FROM client_a_products
    UNION ALL BY NAME
    SELECT 'C' AS client_id, * FROM client_c_products
) r
