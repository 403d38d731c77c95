-- uses: stg_products, product_name_matches
WITH RECURSIVE links AS MATERIALIZED (
    SELECT 'A' || sku_a AS one, 'C' || sku_c AS other FROM product_name_matches
    UNION ALL
    SELECT 'C' || sku_c, 'A' || sku_a FROM product_name_matches
), reachable AS (
    SELECT client_id, sku, client_id || sku AS member FROM stg_products WHERE sku <> ''
    UNION
    SELECT client_id, sku, other FROM reachable JOIN links ON one = member
), grouped AS (
    SELECT client_id, sku, min(member) AS master, count(*) AS member_count
    FROM reachable
    GROUP BY ALL
)
SELECT g.client_id, g.sku, m.client_id AS master_client_id, m.sku AS master_sku,
       m.product_name AS master_name, member_count
FROM grouped g JOIN stg_products m ON m.client_id || m.sku = master
