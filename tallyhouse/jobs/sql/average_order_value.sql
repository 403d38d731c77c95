-- uses: fact_order_summary
SELECT 'Client ' || client_id AS client_name, count(*) AS order_count,
       sum(total_amount) AS total_revenue,
       (((sum(total_amount) * 200)::HUGEINT + count(total_amount))
        // nullif(2 * count(total_amount), 0) * 0.01)::DECIMAL(38, 2) AS avg_order_value
FROM fact_order_summary
WHERE order_status = 'COMPLETED' AND NOT (is_duplicate OR has_negative_amt)
GROUP BY client_id
