WITH releases AS (
    SELECT snapshot_date AS live_date, blocks, places,
           (SELECT count(*)
            FROM requests r
            JOIN winners w ON w.ip_num = r.ip_num
            JOIN places p ON p.snapshot_date = w.snapshot_date AND p.geoname_id = w.geoname_id
            WHERE w.snapshot_date = b.snapshot_date) AS found_requests
    FROM (SELECT snapshot_date, count(*) AS blocks FROM ip_blocks GROUP BY ALL) b
    JOIN (SELECT snapshot_date, count(*) AS places FROM geo_places GROUP BY ALL) USING (snapshot_date)
),
actions AS (
    SELECT snapshot_date, 'publish' AS action
    FROM (SELECT snapshot_date FROM ip_blocks UNION SELECT snapshot_date FROM geo_places)
    UNION ALL
    SELECT live_date, unnest(['failed_rerun', 'roll_back'])
    FROM releases WHERE live_date = (SELECT max(live_date) FROM releases)
)
SELECT snapshot_date, action, live_date,
       coalesce(blocks, 0) AS blocks, coalesce(places, 0) AS places, coalesce(found_requests, 0) AS found_requests
FROM actions LEFT JOIN releases ON live_date <= snapshot_date - (action = 'roll_back')::INT
QUALIFY row_number() OVER (PARTITION BY snapshot_date, action ORDER BY live_date DESC) = 1
