-- uses: located_visits
SELECT visit_id, previous.visit_id AS previous_visit_id,
       2 * 3961 * asin(sqrt(least(1, sin((north - previous.north) / 2) ** 2
           + cos(north) * cos(previous.north) * sin((east - previous.east) / 2) ** 2)))
           AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM (
    SELECT *, lag(struct_pack(visit_id, north, east))
                  OVER (PARTITION BY client_id, customer_id ORDER BY visited_at, visit_id)
                  AS previous
    FROM located_visits
    WHERE trim(client_id, ' ') <> '' AND trim(customer_id, ' ') <> '' AND visited_at IS NOT NULL
)
WHERE previous IS NOT NULL
