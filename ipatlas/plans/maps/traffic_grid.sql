SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS lat_index,
       floor(longitude * cells_per_degree)::INT AS lon_index, count(*) AS requests, count(DISTINCT ip_num) AS addresses
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM mapped)
GROUP BY 1, 2, 3
