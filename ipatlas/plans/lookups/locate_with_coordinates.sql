SELECT request_id, block_ord, network, CASE WHEN has_coordinates THEN latitude END AS latitude,
       CASE WHEN has_coordinates THEN longitude END AS longitude, accuracy_radius
FROM requests LEFT JOIN current_winners USING (ip_num)
