SELECT w.snapshot_date, country_name, sum(piece_size)::BIGINT AS addresses, count(DISTINCT block_ord) AS blocks,
       sum(piece_size) / sum(sum(piece_size)) OVER (PARTITION BY w.snapshot_date) AS share
FROM won_pieces w
JOIN block_days d ON d.snapshot_date = w.snapshot_date
LEFT JOIN places p ON p.snapshot_date = d.places_date AND p.geoname_id = w.geoname_id
GROUP BY w.snapshot_date, country_name
