-- uses: url_parts
SELECT page_host, utm_source, utm_medium, count(*) AS visit_count,
       count(*) FILTER (event_name = 'checkout') AS checkout_count,
       count(DISTINCT (client_id, customer_id))
           FILTER (trim(client_id, ' ') <> '' AND trim(customer_id, ' ') <> '') AS customer_count,
       checkout_count / visit_count AS checkout_rate
FROM url_parts JOIN (SELECT DISTINCT * FROM web_visits) USING (visit_id)
GROUP BY page_host, utm_source, utm_medium
