WITH runs AS (
    SELECT min(piece_start) AS range_start, max(piece_end) AS range_end, geoname_id
    FROM (
        SELECT *, sum(opens) OVER (ORDER BY piece_start) AS run
        FROM (
            SELECT *, if(lag(piece_end) OVER w = piece_start - 1 AND lag(geoname_id) OVER w = geoname_id, 0, 1) AS opens
            FROM current_pieces WHERE geoname_id IS NOT NULL WINDOW w AS (ORDER BY piece_start)
        )
    )
    GROUP BY run, geoname_id
)
SELECT range_start, range_end, geoname_id, continent_name, country_name, subdivision_1_name, city_name
FROM runs LEFT JOIN current_places USING (geoname_id)
