SELECT source_file, count(*) AS row_count, count(loyalty_tier) AS filled_count,
       filled_count / row_count AS not_null_proportion
FROM client_a_customers
GROUP BY source_file
HAVING filled_count * 100 NOT BETWEEN row_count * 85 AND row_count * 98
