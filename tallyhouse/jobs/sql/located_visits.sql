-- Each distinct visit with a valid position, in radians.
SELECT DISTINCT *, radians(latitude) AS north, radians(longitude) AS east
FROM web_visits
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
