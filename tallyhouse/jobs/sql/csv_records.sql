-- uses: csv_targets
-- Every record of the waiting CSV files, taken apart one field at a time.
WITH RECURSIVE lines AS (
    SELECT target_table, width, source_file, delivered_at AS loaded_at,
           unnest(regexp_split_to_array(raw_csv, '\r?\n')) AS line,
           generate_subscripts(regexp_split_to_array(raw_csv, '\r?\n'), 1) AS row_seq
    FROM csv_deliveries JOIN csv_targets USING (target_table)
), steps AS (
    SELECT * EXCLUDE (line), ltrim(line, ' ') || ',' AS rest, []::VARCHAR[] AS fields
    FROM lines
    WHERE row_seq > 2 AND trim(line, ' ') <> ''
    UNION ALL
    SELECT * EXCLUDE (rest, fields, written, field), ltrim(rest[length(written) + 1:], ' '),
           list_append(fields, if(field IN ('', 'NULL', 'null'), NULL, field))
    FROM (
        SELECT *, if(rest LIKE '"%', regexp_extract(rest, '^("[^"]*")+ *,'),
                     rest[:position(',' IN rest)]) AS written,
               if(rest LIKE '"%', replace(rtrim(written, ', ')[2:-2], '""', '"'),
                  rtrim(written, ', ')) AS field
        FROM steps
    )
    WHERE written <> ''
)
SELECT DISTINCT ON (source_file, row_seq) target_table, source_file, row_seq, loaded_at, fields,
       rest = '' AND length(fields) = width AS is_sound
FROM steps
ORDER BY length(fields) DESC
