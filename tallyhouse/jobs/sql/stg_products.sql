-- uses: product_records
SELECT DISTINCT ON (client_id, sku) client_id, sku, product_name, category, unit_price, currency,
       is_active, coalesce(unit_price > 0, false) AS is_price_valid, loaded_at
FROM product_records
ORDER BY loaded_at, source_file, row_seq
