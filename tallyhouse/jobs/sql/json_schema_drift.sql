-- uses: json_documents
WITH RECURSIVE nodes AS (
    SELECT source_file, loaded_at, '' AS path, document AS node, false AS is_key
    FROM json_documents
    UNION ALL
    SELECT source_file, loaded_at, path || ifnull('/' || key, ''), child, key IS NOT NULL
    FROM (
        SELECT *, unnest(json_keys(node)) AS key,
               unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]')) AS child
        FROM nodes
    )
)
SELECT path[2:] AS element_path, count(*) AS occurrences, count(DISTINCT source_file) AS file_count,
       min(loaded_at) AS first_loaded_at,
       regexp_full_match(element_path, 'client|batchTimestamp|transactions(/id'
           || '|/order(/id|/date|/customer(/id|/name|/email)?)?|/payment(/method|/total)?'
           || '|/items(/sku|/description|/qty|/price(/amount)?)?)?') AS is_known
FROM nodes
WHERE is_key
GROUP BY element_path
