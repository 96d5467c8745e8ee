WITH answers AS (
    SELECT r.snapshot_date, r.country_name AS country_now,
           [r.lookup_status, r.continent_name, r.country_name, r.subdivision_1_name, r.city_name] AS answer_now,
           CASE WHEN w.block_ord IS NULL THEN 'no_block' WHEN coalesce(w.geoname_id, 0) = 0 THEN 'no_geoname'
                WHEN p.loc_ord IS NULL THEN 'no_location' ELSE 'found' END AS status,
           if(w.geoname_id <> 0, [status, p.continent_name, p.country_name, p.subdivision_1_name, p.city_name],
              [status, 'not found', 'not found', 'not found', 'not found']) AS answer_then
    FROM (SELECT * FROM located, block_days WHERE ip_num IS NOT NULL AND age > 1) r
    LEFT JOIN winners w ON w.ip_num = r.ip_num AND w.snapshot_date = r.snapshot_date
    LEFT JOIN places p ON p.geoname_id = w.geoname_id AND p.snapshot_date = r.places_date
)
SELECT snapshot_date, count(*) AS requests, count(*) FILTER (answer_then IS DISTINCT FROM answer_now) AS stale_requests,
       count(*) FILTER (answer_then[3] IS DISTINCT FROM country_now) AS wrong_country_requests,
       stale_requests / count(*) AS stale_share
FROM answers GROUP BY snapshot_date
