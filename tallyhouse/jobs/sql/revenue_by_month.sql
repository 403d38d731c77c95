-- uses: checked_lines
SELECT year(order_day)::INT AS year, month(order_day)::INT AS month,
       monthname(order_day) AS month_name, sum(signed_total) AS revenue
FROM checked_lines
WHERE date_key IS NOT NULL AND NOT (is_duplicate OR has_negative_amt)
GROUP BY ALL
