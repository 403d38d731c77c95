SELECT visit_id AS v_visit_id, nullif(client_id, '') AS v_client_id,
       nullif(customer_id, '') AS v_customer_id, nullif(event_name, '') AS v_event_name,
       nullif(page_url, '') AS v_page_url, nullif(referrer_url, '') AS v_referrer_url,
       visited_at AS v_visited_at, received_at AS v_received_at
FROM web_visits
