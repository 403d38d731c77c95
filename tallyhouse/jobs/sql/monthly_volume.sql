-- uses: fact_lines_flagged, fact_order_summary, calendar_days
WITH entries AS (
    SELECT date_trunc('month', full_date) AS month_start, client_id, transaction_id,
           o.order_id, total_amount,
           row_number() OVER (PARTITION BY month_start, client_id, o.order_id) = 1 AS is_first
    FROM (FROM fact_lines_flagged WHERE NOT is_duplicate) l
    FULL JOIN (FROM fact_order_summary WHERE NOT is_duplicate) o USING (client_id, order_id)
    JOIN calendar_days d ON d.date_key = coalesce(l.date_key, o.date_key)
)
SELECT year(month_start)::INT AS year, month(month_start)::INT AS month,
       monthname(month_start) AS month_name,
       count(DISTINCT client_id || transaction_id) AS transaction_count,
       count(DISTINCT client_id || order_id) AS order_count,
       sum(total_amount) FILTER (is_first) AS revenue
FROM entries
GROUP BY month_start
