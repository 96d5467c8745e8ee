WITH block_counts AS (
    SELECT snapshot_date, count(*) AS blocks, count(*) FILTER (size IS NULL) AS bad_networks,
           count(*) FILTER (loc_ord IS NULL) AS unresolved
    FROM blocks LEFT JOIN places USING (snapshot_date, geoname_id) GROUP BY snapshot_date
),
days AS (
    SELECT snapshot_date, coalesce(blocks, 0) AS blocks, coalesce(places, 0) AS places,
           coalesce(bad_networks, 0) AS bad_networks, coalesce(unresolved, 0) AS unresolved
    FROM block_counts FULL JOIN (SELECT snapshot_date, count(*) AS places FROM geo_places GROUP BY 1)
        USING (snapshot_date)
)
SELECT *, CASE WHEN blocks = 0 OR places = 0 THEN 'incomplete'
               WHEN 10 * abs(blocks - previous_blocks) > previous_blocks THEN 'size_jump'
               WHEN 10 * (bad_networks + unresolved) > blocks THEN 'dirty' ELSE 'pass' END AS verdict
FROM (
    SELECT *, (SELECT arg_max(c.blocks, c.snapshot_date) FROM block_counts c WHERE c.snapshot_date < days.snapshot_date)
                  AS previous_blocks
    FROM days
)
