-- Every element of the XML files that are read and whose tags balance, with its path from the
-- root, its place among its namesakes at each level, and the text that it starts with.
WITH RECURSIVE tokens AS (
    SELECT source_file, loaded_at, unnest(tokens) AS token,
           generate_subscripts(tokens, 1) AS position
    FROM (
        SELECT source_file, loaded_at,
               regexp_extract_all(regexp_replace(raw_xml, '<!--.*?-->|<\?.*?\?>', '', 'gs'),
                                  '(?s)<[^!>][^>]*>(?:[^<]|<!\[CDATA\[.*?\]\]>)*') AS tokens
        FROM client_a_transactions_xml
        WHERE contains(source_file, 'ClientA_Transactions') AND source_file LIKE '%.xml'
    )
), tags AS (
    SELECT *, regexp_extract(token, '^</?([^\s/>]+)', 1) AS name,
           CASE WHEN token LIKE '</%' THEN -1 WHEN regexp_matches(token, '^<[^>]*/>') THEN 0
                ELSE 1 END AS step,
           sum(step) OVER (PARTITION BY source_file ORDER BY position) AS still_open
    FROM tokens
), openings AS (
    SELECT *, still_open + 1 - step AS depth
    FROM tags
    QUALIFY step >= 0
        AND min(position) FILTER (still_open = 0) OVER (PARTITION BY source_file)
            = max(position) OVER (PARTITION BY source_file)
), with_parents AS (
    -- Each element is listed on its own level and on its parent's, where it follows that parent.
    SELECT *, max(position) FILTER (level = depth)
                  OVER (PARTITION BY source_file, level ORDER BY position) AS parent
    FROM (SELECT *, unnest([depth, depth - 1]) AS level FROM openings)
    QUALIFY level < depth
), linked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY source_file, parent, name ORDER BY position) AS place
    FROM with_parents
), tree AS (
    SELECT *, name AS path, [place] AS places FROM linked WHERE depth = 1
    UNION ALL
    SELECT e.*, t.path || '/' || e.name, list_append(t.places, e.place)
    FROM linked e JOIN tree t ON e.source_file = t.source_file AND e.parent = t.position
)
SELECT source_file, loaded_at, position, depth, name, token, path, places,
       nullif(trim(
           if(contains(token, '<![CDATA['), regexp_extract(token, '(?s)<!\[CDATA\[(.*?)\]\]>', 1),
              regexp_replace(token, '^<[^>]*>', '').replace('&lt;', '<').replace('&gt;', '>')
                  .replace('&apos;', '''').replace('&quot;', '"').replace('&amp;', '&')),
           E' \t\r\n'), '') AS text,
       step = 0 AS is_self_closed
FROM tree
