SELECT client_id, customer_id, count(*) AS row_count
FROM web_visits
GROUP BY ALL
HAVING bool_and(latitude IS NULL)
