-- uses: order_records
-- The distinct counts that the daily sketches estimate.
SELECT client_id, grain, date_trunc(grain, order_date)::DATE AS period_start,
       count(*) AS record_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM order_records)
WHERE order_date IS NOT NULL AND customer_id <> ''
GROUP BY ALL
