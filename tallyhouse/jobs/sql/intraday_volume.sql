-- uses: document_batches
SELECT *, transaction_count / nullif(sum(transaction_count) OVER (PARTITION BY client_id), 0)
              AS transaction_share
FROM (
    SELECT client_id, hour(batch_time)::INT AS hour,
           CASE WHEN hour < 6 THEN 'Night' WHEN hour < 12 THEN 'Morning'
                WHEN hour < 18 THEN 'Afternoon' WHEN hour < 24 THEN 'Evening'
                ELSE 'Unknown' END AS day_part,
           count(*) AS batch_count, sum(transaction_count)::BIGINT AS transaction_count
    FROM document_batches
    GROUP BY client_id, hour
)
