SELECT country_name, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY country_name) AS share
FROM (SELECT country_name, make_timestamp(epoch_us(ts)) + to_minutes(utc_offset_minutes) AS local_time FROM found)
WHERE country_name IS NOT NULL AND local_time IS NOT NULL
GROUP BY 1, 2, 3
