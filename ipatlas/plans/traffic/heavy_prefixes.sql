-- Each row is charged to the narrowest prefix at which enough uncharged rows meet.
WITH taken AS (SELECT ip_num, count(*) OVER () AS total FROM requests WHERE ip_num IS NOT NULL),
at_32 AS (SELECT *, CASE WHEN 1000 * count(*) OVER (PARTITION BY ip_num) >= total THEN 32 END AS charged FROM taken),
at_24 AS (
    SELECT ip_num, total, coalesce(charged, CASE WHEN 1000 * count(*) OVER w >= total THEN 24 END) AS charged
    FROM at_32 WINDOW w AS (PARTITION BY ip_num >> 8, charged)
),
at_16 AS (
    SELECT ip_num, total, coalesce(charged, CASE WHEN 1000 * count(*) OVER w >= total THEN 16 END) AS charged
    FROM at_24 WINDOW w AS (PARTITION BY ip_num >> 16, charged)
),
at_8 AS (
    SELECT ip_num, total, coalesce(charged, CASE WHEN 1000 * count(*) OVER w >= total THEN 8 END) AS charged
    FROM at_16 WINDOW w AS (PARTITION BY ip_num >> 24, charged)
)
SELECT format('{}.{}.{}.{}/{}', start >> 24, (start >> 16) & 255, (start >> 8) & 255, start & 255, prefix_len)
    AS network,
       prefix_len, count(*) AS requests, count(*) FILTER (charged = prefix_len) AS residual_requests
FROM (SELECT *, (ip_num >> (32 - prefix_len)) << (32 - prefix_len) AS start
      FROM (SELECT *, unnest([32, 24, 16, 8]) AS prefix_len FROM at_8))
GROUP BY start, prefix_len
HAVING residual_requests > 0
