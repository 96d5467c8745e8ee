(SELECT 'ipv4_table' AS served_table, (row_number() OVER (ORDER BY block_ord))::INT AS position,
        network, geoname_id, latitude, longitude
 FROM current_blocks ORDER BY block_ord LIMIT 20)
UNION ALL BY NAME
(SELECT 'data_table' AS served_table, (row_number() OVER (ORDER BY loc_ord))::INT AS position,
        geoname_id, continent_name, country_name, subdivision_1_name, city_name
 FROM geo_places JOIN place_days USING (snapshot_date) WHERE age = 1 ORDER BY loc_ord LIMIT 20)
