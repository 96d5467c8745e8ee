WITH hotspots AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, latitude, longitude))::INT AS position, latitude, longitude,
           count(*) AS own_requests
    FROM mapped GROUP BY latitude, longitude QUALIFY position <= 100
)
SELECT h.*, count(*) AS nearby_requests, count(DISTINCT visitor_id) AS nearby_visitors
FROM hotspots h
JOIN mapped m ON 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(m.latitude - h.latitude) / 2), 2)
    + cos(radians(h.latitude)) * cos(radians(m.latitude))
        * pow(sin(radians(m.longitude - h.longitude) / 2), 2)))) <= 100
GROUP BY ALL
