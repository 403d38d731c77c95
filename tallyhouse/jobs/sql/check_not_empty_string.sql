SELECT visit_id, column_name, text = '' AS fails_untrimmed
FROM (
    SELECT visit_id,
           unnest(['customer_id', 'event_name', 'page_url', 'referrer_url']) AS column_name,
           unnest([customer_id, event_name, page_url, referrer_url]) AS text
    FROM web_visits
)
WHERE trim(text, ' ') = ''
