WITH narrowest AS (
    SELECT ip_num, block_ord, geoname_id, block_ord <> min(block_ord) OVER (PARTITION BY ip_num) AS differs
    FROM addresses JOIN current_blocks ON ip_num BETWEEN range_start AND range_end
    QUALIFY row_number() OVER (PARTITION BY ip_num ORDER BY prefix_len DESC, block_ord) = 1
)
SELECT request_id, block_ord,
       if(n.geoname_id <> 0, continent_name, 'not found') AS continent_name,
       if(n.geoname_id <> 0, country_name, 'not found') AS country_name,
       if(n.geoname_id <> 0, subdivision_1_name, 'not found') AS subdivision_1_name,
       if(n.geoname_id <> 0, city_name, 'not found') AS city_name,
       CASE WHEN r.ip_num IS NULL THEN 'invalid_ip' WHEN block_ord IS NULL THEN 'no_block'
            WHEN coalesce(n.geoname_id, 0) = 0 THEN 'no_geoname' WHEN loc_ord IS NULL THEN 'no_location'
            ELSE 'found' END AS lookup_status,
       coalesce(differs, false) AS differs
FROM requests r
LEFT JOIN narrowest n ON n.ip_num = r.ip_num
LEFT JOIN current_places p ON p.geoname_id = n.geoname_id
