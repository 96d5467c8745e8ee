SELECT request_id, coalesce(own.continent_name, if(own.loc_ord IS NULL, registered.continent_name, NULL))
    AS continent_name,
       coalesce(own.country_name, registered.country_name) AS country_name,
       CASE WHEN own.loc_ord IS NOT NULL THEN 'block' WHEN registered.loc_ord IS NOT NULL THEN 'registered'
            ELSE 'none' END AS source
FROM requests
LEFT JOIN current_winners w USING (ip_num)
LEFT JOIN current_places own ON own.geoname_id = w.geoname_id AND own.country_name IS NOT NULL
LEFT JOIN current_places registered
       ON registered.geoname_id = w.registered_country_geoname_id AND registered.country_name IS NOT NULL
