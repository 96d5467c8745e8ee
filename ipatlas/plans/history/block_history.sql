SELECT canonical_network AS network, min(snapshot_date) AS valid_from,
       CASE WHEN min(age) > 1 THEN max(next_date) END AS valid_to, geoname_id, latitude, longitude
FROM (
    SELECT *, age - row_number() OVER (PARTITION BY canonical_network, geoname_id, latitude, longitude ORDER BY age)
        AS run
    FROM networks JOIN block_days USING (snapshot_date)
)
GROUP BY canonical_network, geoname_id, latitude, longitude, run
