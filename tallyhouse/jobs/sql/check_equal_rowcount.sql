SELECT load_date, count_a, count_b, abs(count_a - count_b) AS diff_count,
       abs(ifnull(count_a, 0) - ifnull(count_b, 0)) AS strict_diff_count
FROM (SELECT loaded_at::DATE AS load_date, count(*) AS count_a FROM client_c_orders GROUP BY ALL)
FULL JOIN (
    SELECT loaded_at::DATE AS load_date, count(*) AS count_b FROM client_c_payments GROUP BY ALL
) USING (load_date)
