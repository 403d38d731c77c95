-- uses: checked_lines
WITH weeks AS (
    SELECT client_name, date_trunc('week', order_day)::DATE AS week_start,
           sum(signed_total) AS revenue
    FROM checked_lines
    WHERE order_day IS NOT NULL AND NOT (is_duplicate OR has_negative_amt)
    GROUP BY ALL
)
SELECT w.*, p.revenue AS previous_revenue,
       (w.revenue - p.revenue)::DOUBLE / nullif(abs(p.revenue), 0) AS growth
FROM weeks w LEFT JOIN weeks p ON p.client_name = w.client_name AND p.week_start = w.week_start - 7
