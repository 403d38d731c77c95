-- uses: xml_transaction_lines, json_transaction_lines
-- Both clients' lines with a transaction id, with their signs, and whether each is a repeat.
SELECT *, row_number() OVER (
           PARTITION BY client_id, transaction_id, customer_id, order_id, sku, abs(quantity),
                        unit_price
           ORDER BY loaded_at, source_file, txn_pos, item_pos) > 1 AS is_duplicate,
       try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS order_day
FROM (
    SELECT 'A' AS client_id, 1::BIGINT AS client_key, * FROM xml_transaction_lines
    UNION ALL
    SELECT 'C', 3, * FROM json_transaction_lines
)
WHERE trim(transaction_id, ' ') <> ''
