SELECT date_hour, count(DISTINCT visit_id) AS visit_count,
       count(DISTINCT visit_id) FILTER (event_name = 'checkout') AS checkout_count
FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-01-08', INTERVAL 1 HOUR) hours(date_hour)
LEFT JOIN web_visits ON date_trunc('hour', visited_at) = date_hour
GROUP BY date_hour
