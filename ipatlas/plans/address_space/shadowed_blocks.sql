WITH won AS (SELECT block_ord, sum(piece_size)::BIGINT AS won FROM current_pieces GROUP BY block_ord)
SELECT b.block_ord, b.network, b.size AS addresses, coalesce(won, 0) AS won_addresses, won IS NULL AS unreachable,
       min(hider.block_ord) AS first_hider_ord
FROM current_blocks b
LEFT JOIN won USING (block_ord)
JOIN current_blocks hider ON hider.range_start <= b.range_end AND b.range_start <= hider.range_end
WHERE coalesce(won, 0) < b.size AND hider.block_ord < b.block_ord
GROUP BY ALL
