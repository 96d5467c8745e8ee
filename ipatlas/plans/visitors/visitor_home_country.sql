SELECT visitor_id, country_name AS home_country, days::INT AS home_days, (count(*) OVER visitor)::INT AS countries,
       (sum(requests) OVER visitor - requests)::BIGINT AS away_requests
FROM (
    SELECT visitor_id, country_name, count(DISTINCT day) AS days, count(DISTINCT request_id) AS requests
    FROM found WHERE visitor_id IS NOT NULL AND country_name IS NOT NULL GROUP BY visitor_id, country_name
)
WINDOW visitor AS (PARTITION BY visitor_id)
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY days DESC, requests DESC, country_name) = 1
