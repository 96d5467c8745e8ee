SELECT own.country_name, registered.country_name AS registered_country_name, count(*) AS requests,
       count(*) FILTER (is_anonymous_proxy = 1) AS proxy_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY own.country_name) AS share
FROM requests
JOIN current_winners w USING (ip_num)
JOIN current_places own ON own.geoname_id = w.geoname_id AND own.country_name IS NOT NULL
LEFT JOIN current_places registered ON registered.geoname_id = w.registered_country_geoname_id
GROUP BY 1, 2
