SELECT * FROM (
    SELECT block_ord,
           unnest([CASE WHEN size IS NULL THEN 'bad_network' END,
                   CASE WHEN written <> range_start THEN 'host_bits' END,
                   CASE WHEN size > 0 AND block_ord NOT IN (SELECT block_ord FROM networks) THEN 'repeated_network' END,
                   CASE WHEN coalesce(b.geoname_id, 0) = 0 THEN 'no_geoname'
                       WHEN loc_ord IS NULL THEN 'unknown_geoname' END,
                   CASE WHEN (latitude IS NOT NULL OR longitude IS NOT NULL) AND NOT has_coordinates
                        THEN 'bad_coordinates' END]) AS problem,
           b.snapshot_date
    FROM blocks b
    JOIN block_days d ON d.snapshot_date = b.snapshot_date
    LEFT JOIN places p ON p.snapshot_date = d.places_date AND p.geoname_id = b.geoname_id
)
WHERE problem IS NOT NULL
