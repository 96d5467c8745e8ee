WITH placed AS (SELECT * FROM current_blocks WHERE has_coordinates AND geoname_id <> 0),
usual AS (
    SELECT geoname_id, latitude AS usual_latitude, longitude AS usual_longitude FROM placed
    GROUP BY geoname_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY geoname_id ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT block_ord, geoname_id, usual_latitude, usual_longitude,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(usual_latitude - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(usual_latitude))
               * pow(sin(radians(usual_longitude - longitude) / 2), 2)))) AS distance_km
FROM placed JOIN usual USING (geoname_id)
WHERE distance_km > 200
