WITH named AS (
    SELECT *, [continent_name, country_name, subdivision_1_name, city_name] AS names,
           first_value(names) OVER w AS first_names, row_number() OVER w AS copy
    FROM geo_places WINDOW w AS (PARTITION BY snapshot_date, geoname_id ORDER BY loc_ord)
)
SELECT * FROM (
    SELECT loc_ord,
           unnest([CASE WHEN coalesce(geoname_id, 0) = 0 THEN 'no_id' WHEN copy = 1 THEN NULL
                        WHEN names IS NOT DISTINCT FROM first_names THEN 'repeated_id' ELSE 'conflicting_id' END,
                   CASE WHEN country_name IS NULL THEN 'no_country' END,
                   CASE WHEN list_bool_or([name = '' OR name LIKE ' %' OR name LIKE '% ' FOR name IN names])
                        THEN 'untidy_name' END,
                   CASE WHEN list_bool_or([regexp_matches(name, '[^\x{0}-\x{FFFF}]') FOR name IN names])
                        THEN 'wide_character' END]) AS problem,
           snapshot_date
    FROM named
)
WHERE problem IS NOT NULL
