-- uses: calendar_days, dated_orders
SELECT date_key, full_date, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, coalesce(monthname(full_date), 'Unknown') AS month_name,
       week(full_date)::INT AS week_of_year, day(full_date)::INT AS day_of_month,
       dayofweek(full_date)::INT AS day_of_week,
       coalesce(dayname(full_date), 'Unknown') AS day_name, isodow(full_date) > 5 AS is_weekend,
       (SELECT count(*) FROM dated_orders o WHERE coalesce(o.date_key, -1) = d.date_key)
           AS order_count
FROM (FROM calendar_days UNION ALL VALUES (-1, NULL::DATE)) d
