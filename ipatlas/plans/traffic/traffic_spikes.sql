WITH hourly AS (
    SELECT country_name, epoch_hour, min(day) AS day, count(*) AS requests
    FROM found WHERE country_name IS NOT NULL GROUP BY country_name, epoch_hour
)
SELECT h.country_name, to_timestamp(h.epoch_hour * 3600) AS hour_start, h.requests,
       coalesce(sum(earlier.requests), 0) / 7 AS baseline
FROM hourly h
LEFT JOIN hourly earlier ON earlier.country_name = h.country_name
                        AND h.epoch_hour - earlier.epoch_hour IN (24, 48, 72, 96, 120, 144, 168)
WHERE h.day >= (SELECT min(day) + 7 FROM requests) AND h.requests >= 10
GROUP BY h.country_name, h.epoch_hour, h.requests
HAVING 7 * h.requests > 3 * coalesce(sum(earlier.requests), 0)
