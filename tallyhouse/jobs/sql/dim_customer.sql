-- uses: stg_customer
SELECT row_number() OVER (ORDER BY client_id, customer_id NULLS LAST) AS customer_key, customer_id,
       if(client_id = 'A', 1, 3)::BIGINT AS client_key, first_name, last_name,
       first_name || ' ' || last_name AS full_name, email,
       if(loyalty_tier IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE'), loyalty_tier, 'UNKNOWN')
           AS loyalty_tier,
       signup_source, is_active, is_email_valid
FROM stg_customer
UNION ALL
VALUES (-1, 'UNKNOWN', 1, 'Unknown', 'Customer', 'Unknown Customer', 'unknown@unknown.com',
        'UNKNOWN', 'UNMATCHED', false, false)
