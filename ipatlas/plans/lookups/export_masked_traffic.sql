SELECT DISTINCT request_id, day,
       (ip_num >> 24) || '.' || ((ip_num >> 16) & 255) || '.' || ((ip_num >> 8) & 255) || '.0/24' AS masked_network,
       country_name, city_name, lookup_status
FROM located
