WITH placed AS (
    SELECT block_ord, geoname_id, latitude, longitude, city_name
    FROM current_blocks LEFT JOIN current_places USING (geoname_id) WHERE has_coordinates
),
in_reach AS (
    SELECT u.block_ord, n.geoname_id, n.city_name,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(n.latitude - u.latitude) / 2), 2)
               + cos(radians(u.latitude)) * cos(radians(n.latitude))
                   * pow(sin(radians(n.longitude - u.longitude) / 2), 2)))) AS km
    FROM placed u JOIN placed n ON n.latitude BETWEEN u.latitude - 0.5 AND u.latitude + 0.5
    WHERE u.city_name IS NULL AND n.city_name IS NOT NULL AND km <= 50
),
nearest AS (
    SELECT block_ord, min(geoname_id) AS nearest_geoname_id, arg_min(city_name, geoname_id) AS city_name,
           min(km) AS distance_km
    FROM (SELECT * FROM in_reach QUALIFY km <= min(km) OVER (PARTITION BY block_ord) + 1e-6)
    GROUP BY block_ord
)
SELECT block_ord, nearest_geoname_id, nearest.city_name, distance_km
FROM placed LEFT JOIN nearest USING (block_ord) WHERE placed.city_name IS NULL
