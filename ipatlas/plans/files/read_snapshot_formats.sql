SELECT file_format, loc_ord, geoname_id,
       if(file_format = 'csv', nullif(continent_name, 'null'), continent_name) AS continent_name,
       if(file_format = 'csv', nullif(country_name, 'null'), country_name) AS country_name,
       if(file_format = 'csv', nullif(subdivision_1_name, 'null'), subdivision_1_name) AS subdivision_1_name,
       if(file_format = 'csv', nullif(city_name, 'null'), city_name) AS city_name
FROM (SELECT *, unnest(['csv', 'json', 'parquet', 'orc']) AS file_format FROM geo_places)
JOIN place_days USING (snapshot_date)
WHERE age = 1
