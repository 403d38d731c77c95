-- The JSON files that are read and hold one valid object.
SELECT source_file, loaded_at, try_cast(raw_json AS JSON) AS document
FROM client_c_transactions_json
WHERE source_file LIKE '%transactions.json' AND json_type(try_cast(raw_json AS JSON)) = 'OBJECT'
