-- uses: checked_lines, customer_history_scd2
SELECT client_name, v.loyalty_tier, count(*) AS line_count, sum(signed_total) AS revenue
FROM checked_lines l
LEFT JOIN customer_history_scd2 v
  ON v.client_id = l.client_id AND v.customer_id = l.customer_id
 AND valid_from::DATE <= order_day AND (is_current OR valid_to::DATE > order_day)
WHERE NOT (is_duplicate OR has_negative_amt)
GROUP BY ALL
