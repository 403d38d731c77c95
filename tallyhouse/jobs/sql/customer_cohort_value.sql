-- uses: fact_orders, calendar_days
WITH lines AS (
    SELECT client_key, customer_key, line_total, date_trunc('week', full_date)::DATE AS line_week,
           min(line_week) OVER (PARTITION BY customer_key) AS cohort_week
    FROM fact_orders JOIN calendar_days USING (date_key)
    WHERE customer_key > 0
), sized AS (
    SELECT *, count(DISTINCT customer_key) OVER (PARTITION BY client_key, cohort_week)
                  AS cohort_size
    FROM lines
), weeks AS (
    SELECT client_key, cohort_week, ((line_week - cohort_week) // 7)::INT AS week_offset,
           cohort_size, count(DISTINCT customer_key) AS active_customers, sum(line_total) AS spend
    FROM sized
    GROUP BY ALL
)
SELECT *, (sum(spend) OVER (PARTITION BY client_key, cohort_week ORDER BY week_offset))::DOUBLE
          / cohort_size AS value_per_customer
FROM weeks
