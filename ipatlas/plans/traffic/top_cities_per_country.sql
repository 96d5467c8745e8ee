SELECT country_name, (row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, geoname_id))::INT
    AS position,
       geoname_id, city_name, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY country_name) AS share
FROM found WHERE country_name IS NOT NULL AND city_name IS NOT NULL
GROUP BY country_name, geoname_id, city_name
QUALIFY position <= 5
