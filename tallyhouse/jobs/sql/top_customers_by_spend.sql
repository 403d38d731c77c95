-- uses: checked_lines
SELECT (row_number() OVER (ORDER BY total_spend DESC, client_name, full_name NULLS LAST))::INT
           AS spend_rank, *
FROM (
    SELECT full_name, client_name, sum(signed_total) AS total_spend
    FROM checked_lines
    WHERE customer_key IS NOT NULL AND is_price_valid AND NOT (is_duplicate OR has_negative_amt)
    GROUP BY ALL
)
WHERE total_spend IS NOT NULL
QUALIFY spend_rank <= 10
