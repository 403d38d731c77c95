-- uses: product_records
WITH counted AS (
    SELECT DISTINCT ON (client_id, sku, loaded_at) *,
           {'name': product_name, 'category': category, 'price': unit_price, 'active': is_active}
               AS state
    FROM product_records
    WHERE sku <> ''
    ORDER BY source_file DESC, row_seq DESC
), starts AS (
    FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_id, sku ORDER BY loaded_at)
)
SELECT client_id, sku, (row_number() OVER member)::INT AS version_number, product_name, category,
       unit_price, is_active, loaded_at AS valid_from, lead(loaded_at) OVER member AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW member AS (PARTITION BY client_id, sku ORDER BY loaded_at)
