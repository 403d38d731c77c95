-- uses: fact_lines_flagged, fact_order_summary
SELECT fact_table, 'Client ' || client_id AS client_name, transaction_id, order_id, anomaly_notes,
       is_duplicate, has_negative_qty, has_negative_amt, has_missing_date, has_invalid_ref,
       has_missing_sku
FROM (
    SELECT 'transaction' AS fact_table, * FROM fact_lines_flagged
    UNION ALL BY NAME
    SELECT 'order' AS fact_table, * FROM fact_order_summary
)
WHERE anomaly_notes IS NOT NULL
