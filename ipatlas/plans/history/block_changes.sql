WITH earlier AS (
    SELECT next_date AS snapshot_date, canonical_network, geoname_id, latitude, longitude, block_ord
    FROM networks JOIN block_days USING (snapshot_date) WHERE next_date IS NOT NULL
),
later AS (SELECT * FROM networks WHERE snapshot_date > (SELECT min(snapshot_date) FROM ip_blocks))
SELECT snapshot_date, canonical_network AS network,
       CASE WHEN earlier.block_ord IS NULL THEN 'added' WHEN later.block_ord IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.geoname_id AS old_geoname_id, later.geoname_id AS new_geoname_id
FROM earlier FULL JOIN later USING (snapshot_date, canonical_network)
WHERE earlier.block_ord IS NULL OR later.block_ord IS NULL OR earlier.geoname_id IS DISTINCT FROM later.geoname_id
   OR earlier.latitude IS DISTINCT FROM later.latitude OR earlier.longitude IS DISTINCT FROM later.longitude
