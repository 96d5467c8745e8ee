SELECT request_id, ip, ip_num, CASE WHEN ip_num IS NOT NULL THEN replace(ip, '::ffff:', '') END AS canonical_ip
FROM requests
