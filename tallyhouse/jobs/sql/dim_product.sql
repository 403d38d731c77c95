-- uses: stg_products
SELECT row_number() OVER (ORDER BY client_id, sku NULLS LAST) AS product_key, sku,
       if(client_id = 'A', 1, 3)::BIGINT AS client_key, product_name, category, unit_price,
       currency, is_active, is_price_valid
FROM stg_products
UNION ALL
VALUES (-1, 'UNKNOWN', 1, 'Unknown Product', 'UNMATCHED', 0.00, 'USD', false, false)
