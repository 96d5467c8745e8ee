SELECT block_ord, network, count(request_id) AS requests, count(DISTINCT ip_num) AS addresses, max(ts) AS last_ts
FROM current_blocks LEFT JOIN located USING (block_ord)
GROUP BY block_ord, network
