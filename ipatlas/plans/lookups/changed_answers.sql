WITH sides AS (
    SELECT side,
           (SELECT min(snapshot_date) FROM block_days WHERE age <= oldest) AS blocks_date,
           (SELECT min(snapshot_date) FROM place_days WHERE age <= oldest) AS places_date
    FROM (VALUES ('old', 2), ('new', 1)) v (side, oldest)
),
answers AS (
    SELECT a.ip_num, side,
           CASE WHEN block_ord IS NULL THEN 'no_block' WHEN coalesce(w.geoname_id, 0) = 0 THEN 'no_geoname'
                WHEN loc_ord IS NULL THEN 'no_location' ELSE 'found' END AS status,
           if(w.geoname_id <> 0, [continent_name, country_name, subdivision_1_name, city_name],
              ['not found', 'not found', 'not found', 'not found']) AS names
    FROM (SELECT * FROM addresses, sides) a
    LEFT JOIN winners w ON w.ip_num = a.ip_num AND w.snapshot_date = a.blocks_date
    LEFT JOIN places p ON p.geoname_id = w.geoname_id AND p.snapshot_date = a.places_date
)
SELECT ip_num, requests, o.status AS old_status, n.status AS new_status,
       o.names[2] AS old_country_name, n.names[2] AS new_country_name,
       o.names[4] AS old_city_name, n.names[4] AS new_city_name
FROM (SELECT ip_num, count(*) AS requests FROM requests GROUP BY ip_num)
JOIN answers o USING (ip_num) JOIN answers n USING (ip_num)
WHERE o.side = 'old' AND n.side = 'new' AND (o.status <> n.status OR o.names IS DISTINCT FROM n.names)
