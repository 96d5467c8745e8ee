SELECT (start >> 24) || '.' || ((start >> 16) & 255) || '.' || ((start >> 8) & 255) || '.0/24' AS network,
       requests, addresses, first_ts, last_ts,
       EXISTS (SELECT 1 FROM current_blocks WHERE range_start <= start + 255 AND range_end >= start) AS partly_covered
FROM (
    SELECT ip_num - ip_num % 256 AS start, count(*) AS requests, count(DISTINCT ip_num) AS addresses,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM located WHERE lookup_status = 'no_block' GROUP BY start
)
