SELECT day, lookup_status, count(*) AS requests, count(DISTINCT ip) AS inputs,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM located GROUP BY day, lookup_status
