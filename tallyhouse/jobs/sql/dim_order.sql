-- uses: stg_orders
SELECT row_number() OVER (ORDER BY client_id, order_id NULLS LAST) AS order_key, order_id,
       if(client_id = 'A', 1, 3)::BIGINT AS client_key,
       if(order_status <> '', dense_rank() OVER (ORDER BY nullif(order_status, '') NULLS LAST), -1)
           AS order_status_key,
       if(channel <> '', dense_rank() OVER (ORDER BY nullif(channel, '') NULLS LAST), -1)
           AS channel_key
FROM stg_orders
UNION ALL
VALUES (-1, 'UNKNOWN', 1, -1, -1)
