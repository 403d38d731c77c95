-- Every raw customer record of both clients, cleaned.
SELECT client_id, trim(customer_id, ' ') AS customer_id, first_name, last_name,
       trim(email, ' ') AS email, loyalty_tier, signup_source,
       CASE WHEN lower(trim(is_active, ' ')) IN ('true', '1', 'yes') THEN true
            WHEN lower(trim(is_active, ' ')) IN ('false', '0', 'no') THEN false END AS is_active,
       coalesce(trim(email, ' ') LIKE '_%@_%._%' AND email NOT LIKE '%@%@%'
                AND NOT regexp_matches(trim(email, ' '), '[[:space:]]'), false) AS is_email_valid,
       loaded_at, source_file, row_seq
FROM (
    SELECT 'A' AS client_id, customer_id, trim(first_name, ' ') AS first_name,
           trim(last_name, ' ') AS last_name, email,
           if(trim(loyalty_tier, ' ') <> '', trim(loyalty_tier, ' '), 'UNKNOWN') AS loyalty_tier,
           trim(signup_source, ' ') AS signup_source, is_active, loaded_at, source_file, row_seq
    FROM client_a_customers
    UNION ALL
    SELECT 'C', customer_id, words[1], words[2], email,
           coalesce(MAP {'VIP': 'PLATINUM', 'REGULAR': 'SILVER', 'NEW': 'BRONZE'}
                        [upper(trim(segment, ' '))], 'UNKNOWN'),
           NULL, is_active, loaded_at, source_file, row_seq
    FROM (
        SELECT *, string_split(nullif(trim(customer_name, ' '), ''), ' ') AS words
        FROM client_c_customers
    )
)
