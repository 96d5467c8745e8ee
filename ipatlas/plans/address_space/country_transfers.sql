SELECT old_place.country_name AS old_country_name, new_place.country_name AS new_country_name,
       sum(pieces.piece_size)::BIGINT AS addresses
FROM pieces
LEFT JOIN (SELECT * FROM won_pieces WHERE snapshot_date = (SELECT min(snapshot_date) FROM ip_blocks)) old_piece
       USING (piece_start)
LEFT JOIN current_pieces new_piece USING (piece_start)
LEFT JOIN (SELECT * FROM places WHERE snapshot_date = (SELECT min(snapshot_date) FROM geo_places)) old_place
       ON old_place.geoname_id = old_piece.geoname_id
LEFT JOIN current_places new_place ON new_place.geoname_id = new_piece.geoname_id
WHERE old_place.country_name IS DISTINCT FROM new_place.country_name
GROUP BY 1, 2
