SELECT gap_start, gap_end, gap_end - gap_start + 1 AS addresses,
       format('{}.{}.{}.{}', gap_start >> 24, (gap_start >> 16) & 255, (gap_start >> 8) & 255, gap_start & 255)
           AS first_ip,
       format('{}.{}.{}.{}', gap_end >> 24, (gap_end >> 16) & 255, (gap_end >> 8) & 255, gap_end & 255) AS last_ip
FROM (
    SELECT coalesce(max(range_end) OVER (ORDER BY range_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) + 1
               AS gap_start,
           range_start - 1 AS gap_end
    FROM (SELECT range_start, range_end FROM current_blocks WHERE size > 0 UNION ALL SELECT 4294967296, 4294967296)
)
WHERE gap_start <= gap_end
