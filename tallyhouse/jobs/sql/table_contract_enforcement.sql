-- uses: product_records
WITH judged AS (
    SELECT *, CASE WHEN ifnull(sku, '') = '' THEN 'not_null'
                   WHEN length(sku) > 50 OR length(product_name) > 200 OR length(category) > 100
                        OR length(currency) > 10 THEN 'too_long'
                   WHEN price_text <> '' AND unit_price IS NULL
                        OR active_text <> '' AND is_active IS NULL THEN 'bad_type' END AS fault
    FROM product_records
)
SELECT client_id, source_file, row_seq, nullif(sku, '') AS sku,
       nullif(product_name, '') AS product_name, nullif(category, '') AS category, unit_price,
       if(currency <> '', currency, 'USD') AS currency,
       if(active_text <> '', is_active, true) AS is_active,
       coalesce(fault, if(count(*) FILTER (fault IS NULL) OVER so_far > 1, 'unique', NULL))
           AS violation
FROM judged
WINDOW so_far AS (PARTITION BY client_id, sku ORDER BY loaded_at, source_file, row_seq)
