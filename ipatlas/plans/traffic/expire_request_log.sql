WITH once AS (SELECT DISTINCT request_id, day, country_name FROM located)
SELECT day, country_name,
       count(*) FILTER (day <= (SELECT max(day) FROM once) - 7) AS expired_requests,
       count(*) - expired_requests AS kept_requests
FROM once GROUP BY day, country_name
