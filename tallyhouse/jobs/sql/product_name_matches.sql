-- uses: stg_products
WITH names AS (
    SELECT *, lower(regexp_replace(product_name, '[^A-Za-z0-9]', '', 'g')) AS match_name
    FROM stg_products
    WHERE sku <> '' AND length(match_name) >= 8
)
SELECT a.sku AS sku_a, c.sku AS sku_c, a.product_name AS name_a, c.product_name AS name_c,
       levenshtein(a.match_name, c.match_name)::INT AS edit_distance
FROM names a JOIN names c ON abs(length(a.match_name) - length(c.match_name)) <= 2
WHERE a.client_id = 'A' AND c.client_id = 'C' AND levenshtein(a.match_name, c.match_name) <= 2
