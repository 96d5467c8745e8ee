WITH RECURSIVE cells AS (
    SELECT floor(4 * latitude)::INT AS lat_index, floor(4 * if(longitude = 180, -180, longitude))::INT AS lon_index,
           count(*) AS blocks, min(block_ord) AS cell
    FROM current_blocks WHERE has_coordinates GROUP BY 1, 2 HAVING count(*) >= 3
),
neighbours AS (
    SELECT a.cell AS src, b.cell AS dst FROM cells a
    JOIN cells b ON b.lat_index BETWEEN a.lat_index - 1 AND a.lat_index + 1
                AND abs(a.lon_index - b.lon_index) IN (0, 1, 1439)
),
reached (cell, other) AS (
    SELECT cell, cell FROM cells UNION SELECT cell, dst FROM reached JOIN neighbours ON src = other
)
SELECT c.lat_index, c.lon_index, c.blocks, min(other) AS area_id, count(*) AS area_cells,
       sum(o.blocks)::BIGINT AS area_blocks
FROM cells c JOIN reached ON reached.cell = c.cell JOIN cells o ON o.cell = other
GROUP BY c.lat_index, c.lon_index, c.blocks
