-- uses: located_visits
-- One kilometre is less than a hundredth of a degree of latitude.
SELECT c.visit_id AS checkout_visit_id, n.visit_id AS near_visit_id,
       2 * 3961 * 1.60934 * asin(sqrt(least(1, sin((n.north - c.north) / 2) ** 2
           + cos(n.north) * cos(c.north) * sin((n.east - c.east) / 2) ** 2))) AS distance_km
FROM located_visits c
JOIN located_visits n ON n.latitude BETWEEN c.latitude - 0.01 AND c.latitude + 0.01
WHERE c.event_name = 'checkout' AND c.visit_id <> n.visit_id AND distance_km <= 1
