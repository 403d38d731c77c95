-- uses: csv_targets, csv_records
SELECT d.source_file, d.target_table,
       CASE WHEN bool_or(raw_csv IS NULL OR width IS NULL) THEN 'SKIPPED'
            WHEN ifnull(bool_and(is_sound), true) THEN 'LOADED'
            WHEN bool_or(is_sound) THEN 'PARTIALLY_LOADED' ELSE 'LOAD_FAILED' END AS status,
       count(row_seq) AS rows_parsed, count(*) FILTER (is_sound) AS rows_loaded,
       count(*) FILTER (NOT is_sound) AS rows_rejected,
       min(row_seq) FILTER (NOT is_sound) AS first_error_line
FROM csv_deliveries d
LEFT JOIN csv_targets t ON t.target_table = d.target_table
LEFT JOIN csv_records r ON r.source_file = d.source_file
GROUP BY d.source_file, d.target_table
