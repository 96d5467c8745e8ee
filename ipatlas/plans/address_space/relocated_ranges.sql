WITH changed AS (
    SELECT piece_start, piece_end, max(geoname_id) FILTER (age = 2) AS old_geoname_id,
           max(geoname_id) FILTER (age = 1) AS new_geoname_id
    FROM won_pieces JOIN block_days USING (snapshot_date)
    WHERE (SELECT count(*) FROM block_days) > 1
    GROUP BY piece_start, piece_end
    HAVING old_geoname_id IS DISTINCT FROM new_geoname_id
)
SELECT min(piece_start) AS range_start, max(piece_end) AS range_end, range_end - range_start + 1 AS addresses,
       old_geoname_id, new_geoname_id
FROM (
    SELECT *, sum(opens) OVER (ORDER BY piece_start) AS run
    FROM (
        SELECT *, if(lag(piece_end) OVER w = piece_start - 1, 0, 1) AS opens
        FROM changed WINDOW w AS (PARTITION BY old_geoname_id, new_geoname_id ORDER BY piece_start)
    )
)
GROUP BY run, old_geoname_id, new_geoname_id
