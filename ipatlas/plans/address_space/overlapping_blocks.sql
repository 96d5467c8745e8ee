SELECT a.snapshot_date, a.block_ord AS earlier_ord, b.block_ord AS later_ord,
       CASE WHEN a.size = b.size THEN 'same' WHEN a.size > b.size THEN 'earlier_wider'
           ELSE 'later_wider' END AS relation,
       least(a.size, b.size) AS shared_addresses, a.geoname_id IS NOT DISTINCT FROM b.geoname_id AS same_geoname
FROM blocks a
JOIN blocks b ON a.snapshot_date = b.snapshot_date AND a.block_ord < b.block_ord
             AND a.range_start <= b.range_end AND b.range_start <= a.range_end
