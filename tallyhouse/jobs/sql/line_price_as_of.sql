-- uses: identified_lines, product_history_scd2
SELECT DISTINCT ON (l.client_id, source_file, txn_pos, item_pos)
       l.client_id, source_file, txn_pos, item_pos, l.sku, order_day AS order_date, l.unit_price,
       version_number, v.unit_price AS list_price,
       (l.unit_price - v.unit_price)::DECIMAL(14, 2) AS price_gap
FROM identified_lines l
LEFT JOIN product_history_scd2 v
  ON v.client_id = l.client_id AND v.sku = l.sku AND v.valid_from::DATE <= order_day
WHERE NOT is_duplicate
ORDER BY version_number DESC
