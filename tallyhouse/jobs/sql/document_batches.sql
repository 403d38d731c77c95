-- uses: xml_elements, json_documents
-- Every readable document, with what its envelope says.
SELECT 'A' AS client_id, source_file,
       nullif(regexp_extract(arg_min(token, position), '\sclient="([^"]*)"', 1), '')
           AS client_label,
       try_strptime(regexp_extract(arg_min(token, position), '\sgeneratedAt="([^"]{20})"', 1),
                    '%Y-%m-%dT%H:%M:%SZ') AS batch_time,
       count(*) FILTER (depth = 2 AND name = 'Transaction') AS transaction_count
FROM xml_elements
GROUP BY source_file
UNION ALL
SELECT 'C', source_file, document ->> '$.client',
       try_strptime(document ->> '$.batchTimestamp', '%Y-%m-%dT%H:%M:%SZ'),
       ifnull(json_array_length(document, '$.transactions'), 0)::BIGINT
FROM json_documents
