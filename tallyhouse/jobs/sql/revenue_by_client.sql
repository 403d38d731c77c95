-- uses: checked_lines
SELECT client_name, sum(signed_total) AS gross_revenue
FROM checked_lines
WHERE is_price_valid AND NOT (is_duplicate OR has_negative_amt OR has_missing_sku)
GROUP BY ALL
