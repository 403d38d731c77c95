SELECT visit_id, lag(visit_id) OVER (ORDER BY visit_id) AS previous_visit_id
FROM web_visits
QUALIFY visit_id::HUGEINT - previous_visit_id <> 1
