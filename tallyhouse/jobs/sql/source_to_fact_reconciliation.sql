-- uses: document_batches, xml_transaction_lines, json_transaction_lines, fact_orders
WITH lines AS (
    SELECT l.*, f.line_total, ifnull(trim(l.transaction_id, ' '), '') = '' AS has_no_id,
           ifnull(l.quantity::DECIMAL(20, 0) * l.unit_price, 0) AS worth
    FROM (
        SELECT 'A' AS client_id, 1 AS client_key, * FROM xml_transaction_lines
        UNION ALL
        SELECT 'C', 3, * FROM json_transaction_lines
    ) l
    LEFT JOIN fact_orders f USING (client_key, source_file, txn_pos, item_pos)
)
SELECT client_id, source_file, transaction_count,
       transaction_count - count(DISTINCT txn_pos) AS transactions_without_lines,
       count(txn_pos) AS lines_read, count(*) FILTER (has_no_id) AS lines_without_id,
       count(*) FILTER (NOT has_no_id AND line_total IS NULL) AS lines_repeated,
       count(line_total) AS lines_loaded, ifnull(sum(worth), 0) AS amount_read,
       ifnull(sum(worth) FILTER (line_total IS NULL), 0) AS amount_dropped,
       ifnull(sum(line_total - worth), 0) AS sign_adjustment,
       ifnull(sum(line_total), 0) AS amount_loaded
FROM document_batches LEFT JOIN lines USING (client_id, source_file)
GROUP BY client_id, source_file, transaction_count
