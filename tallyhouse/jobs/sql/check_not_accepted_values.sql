SELECT loyalty_tier AS value_field, count(*) AS row_count
FROM client_a_customers
WHERE loyalty_tier IN ('TEST', 'DIAMOND', 'VIP', 'gold')
GROUP BY ALL
