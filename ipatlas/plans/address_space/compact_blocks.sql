-- Cover each run from its left end, always with the widest network that fits.
WITH RECURSIVE runs AS (
    SELECT geoname_id, min(piece_start) AS run_start, max(piece_end) AS run_end
    FROM (
        SELECT *, sum(opens) OVER (ORDER BY piece_start) AS run
        FROM (
            SELECT piece_start, piece_end, geoname_id,
                   if(lag(piece_end) OVER w = piece_start - 1 AND lag(geoname_id) OVER w = geoname_id, 0, 1) AS opens
            FROM current_pieces
            WHERE geoname_id IS NOT NULL WINDOW w AS (ORDER BY piece_start)
        )
    )
    GROUP BY run, geoname_id
),
cover (geoname_id, range_start, size, run_end) AS (
    SELECT geoname_id, run_start, 0::BIGINT, run_end FROM runs
    UNION ALL
    SELECT geoname_id, range_start + size,
           least(if(range_start + size = 0, 4294967296, (range_start + size) & -(range_start + size)),
                 1::BIGINT << (length(bin(run_end - range_start - size + 1)) - 1)),
           run_end
    FROM cover WHERE range_start + size <= run_end
)
SELECT format('{}.{}.{}.{}/{}', range_start >> 24, (range_start >> 16) & 255, (range_start >> 8) & 255,
              range_start & 255, 33 - length(bin(size))) AS network,
       geoname_id
FROM cover WHERE size > 0
