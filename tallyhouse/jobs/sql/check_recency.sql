SELECT client_id, customer_id, max(visited_at) AS most_recent,
       TIMESTAMP '2025-12-21 12:00:00' AS threshold,
       most_recent < TIMESTAMP '2025-12-21' AS fails_by_date
FROM web_visits
GROUP BY client_id, customer_id
HAVING most_recent < threshold
