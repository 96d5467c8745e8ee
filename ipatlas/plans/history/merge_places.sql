SELECT geoname_id, continent_name, country_name, subdivision_1_name, city_name,
       min(snapshot_date) OVER id AS first_seen, snapshot_date AS last_seen, (sum(renamed) OVER id)::INT AS renames,
       snapshot_date < (SELECT max(snapshot_date) FROM geo_places) AS retired
FROM (
    SELECT *, [continent_name, country_name, subdivision_1_name, city_name] AS names,
           (lag(names, 1, names) OVER (PARTITION BY geoname_id ORDER BY snapshot_date) IS DISTINCT FROM names)::INT
               AS renamed
    FROM places
)
WINDOW id AS (PARTITION BY geoname_id)
QUALIFY snapshot_date = max(snapshot_date) OVER id
