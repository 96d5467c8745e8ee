SELECT level, CASE WHEN level >= 1 THEN continent_name END AS continent_name,
       CASE WHEN level >= 2 THEN country_name END AS country_name,
       CASE WHEN level >= 3 THEN subdivision_1_name END AS subdivision_1_name,
       CASE WHEN level >= 4 THEN city_name END AS city_name,
       count(*) AS requests, count(DISTINCT ip_num) AS addresses, count(DISTINCT visitor_id) AS visitors
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM found)
GROUP BY 1, 2, 3, 4, 5
