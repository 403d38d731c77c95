SELECT DISTINCT ON (client_id, customer_id) *
FROM web_visits
ORDER BY visited_at DESC NULLS LAST, visit_id DESC
