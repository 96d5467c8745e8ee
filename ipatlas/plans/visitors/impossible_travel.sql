WITH steps AS (
    SELECT request_id, visitor_id, latitude, longitude, lag(request_id) OVER w AS previous_request_id,
           lag(latitude) OVER w AS from_latitude, lag(longitude) OVER w AS from_longitude,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER w) / 1e6 AS elapsed_seconds
    FROM (SELECT DISTINCT * FROM mapped WHERE visitor_id IS NOT NULL)
    WINDOW w AS (PARTITION BY visitor_id ORDER BY ts, request_id)
)
SELECT request_id, visitor_id, previous_request_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(latitude - from_latitude) / 2), 2)
           + cos(radians(from_latitude)) * cos(radians(latitude))
               * pow(sin(radians(longitude - from_longitude) / 2), 2)))) AS distance_km,
       elapsed_seconds
FROM steps
WHERE previous_request_id IS NOT NULL AND distance_km > 500 AND distance_km > 1000 * elapsed_seconds / 3600
