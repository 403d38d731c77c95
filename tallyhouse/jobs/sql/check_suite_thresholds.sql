WITH names AS (
    SELECT lower(column_name) AS name FROM (DESCRIBE web_visits)
    UNION ALL
    SELECT unnest(['visit_id', 'client_id', 'customer_id', 'event_name', 'page_url', 'referrer_url',
                   'latitude', 'longitude', 'visited_at', 'received_at'])
), measures(test_name, measure) AS (
    SELECT 'billed_equal', ifnull(sum(abs(billed - fee + discount - tax)), 0)
    FROM subscription_periods
    UNION ALL
    SELECT 'visit_unique', count(*)
    FROM (SELECT visit_id FROM web_visits GROUP BY visit_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'checkout_has_customer', count(*) - count(customer_id)
    FROM web_visits WHERE event_name = 'checkout'
    UNION ALL
    SELECT 'event_accepted', count(DISTINCT event_name)
    FROM web_visits WHERE event_name NOT IN ('view', 'search', 'cart', 'checkout')
    UNION ALL
    SELECT 'received_not_null', count(*) - count(received_at) FROM web_visits
    UNION ALL
    SELECT 'visit_columns', count(*) FROM (SELECT name FROM names GROUP BY name HAVING count(*) = 1)
)
SELECT test_name, measure::DECIMAL(38, 2) AS fail_value,
       CASE WHEN measure = 0 THEN 'pass'
            WHEN measure > 100 AND test_name <> 'visit_unique' THEN 'error'
            ELSE 'warn' END AS status
FROM measures
