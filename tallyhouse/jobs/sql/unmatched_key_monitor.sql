-- uses: fact_orders
SELECT client_key, loaded_at::DATE AS load_date, count(*) AS line_count,
       count(*) FILTER (customer_key = -1) AS unmatched_customers,
       count(*) FILTER (product_key = -1) AS unmatched_products,
       count(*) FILTER (date_key = -1) AS unmatched_dates,
       count(*) FILTER (customer_key > 0 AND product_key > 0) AS clean_lines,
       ifnull(sum(line_total) FILTER (customer_key > 0 AND product_key > 0), 0) AS clean_amount
FROM fact_orders
GROUP BY ALL
