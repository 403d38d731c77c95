-- uses: fact_orders
SELECT client_key, customer_key, date_key, sum(line_total) AS total_spend,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM fact_orders
GROUP BY ALL
