-- uses: csv_records, dim_customer
WITH delivered AS (
    SELECT *, list_transform(fields, lambda field: trim(field, ' ')) AS f,
           string_split(nullif(f[2], ''), ' ') AS words
    FROM csv_records
    WHERE is_sound AND trim(fields[1], ' ') <> ''
), records AS (
    SELECT 1 AS client_key, f[1] AS customer_id, f[2] || ' ' || f[3] AS name, f[4] AS mail,
           if(f[5] IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE'), f[5], NULL) AS tier,
           lower(f[7]) AS active, loaded_at, source_file, row_seq
    FROM delivered
    WHERE target_table = 'client_a_customers'
    UNION ALL
    SELECT 3, f[1], words[1] || ' ' || words[2], f[3],
           MAP {'VIP': 'PLATINUM', 'REGULAR': 'SILVER', 'NEW': 'BRONZE'}[upper(f[4])],
           lower(f[5]), loaded_at, source_file, row_seq
    FROM delivered
    WHERE target_table = 'client_c_customers'
), changes AS (
    SELECT DISTINCT ON (client_key, customer_id) client_key, customer_id,
           {'full_name': name, 'email': mail, 'loyalty_tier': ifnull(tier, 'UNKNOWN'),
            'is_active': CASE WHEN active IN ('true', '1', 'yes') THEN true
                              WHEN active IN ('false', '0', 'no') THEN false END} AS new
    FROM records
    ORDER BY loaded_at DESC, source_file DESC, row_seq DESC
), members AS (
    SELECT *, struct_pack(full_name, email, loyalty_tier, is_active) AS old FROM dim_customer
)
SELECT coalesce(customer_key, count(customer_key) OVER () - 1 + row_number() OVER (
           PARTITION BY customer_key IS NULL ORDER BY c.client_key, c.customer_id)) AS customer_key,
       coalesce(m.client_key, c.client_key) AS client_key,
       coalesce(m.customer_id, c.customer_id) AS customer_id, unnest(coalesce(new, old)),
       CASE WHEN old IS NULL THEN 'inserted' WHEN coalesce(new, old) IS DISTINCT FROM old
            THEN 'updated' ELSE 'unchanged' END AS change_type
FROM members m
FULL JOIN changes c
  ON c.client_key = m.client_key AND c.customer_id = if(m.customer_key > 0, m.customer_id, NULL)
