SELECT loc_ord, snapshot_date, geoname_id, continent_name, country_name, subdivision_1_name, city_name,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY loc_ord) = 1 AS is_answer
FROM geo_places
WHERE geoname_id = (
    SELECT geoname_id FROM current_blocks WHERE geoname_id <> 0
    GROUP BY geoname_id ORDER BY count(*) DESC, geoname_id LIMIT 1
)
