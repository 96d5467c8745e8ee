SELECT ip_num, (count(block_ord) OVER (PARTITION BY ip_num ORDER BY block_ord))::INT AS match_rank,
       block_ord, network, geoname_id
FROM addresses LEFT JOIN current_blocks ON ip_num BETWEEN range_start AND range_end
