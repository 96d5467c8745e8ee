SELECT day,
       CASE WHEN ip IS NULL OR ip = '' THEN 'missing'
            WHEN bare = '' THEN 'blank'
            WHEN ip LIKE '%,%' THEN 'list'
            WHEN bare <> ip THEN 'padded'
            WHEN ip SIMILAR TO '[0-9.]+:[0-9]+' THEN 'with_port'
            WHEN ip SIMILAR TO '[0-9.]+/[0-9]+' THEN 'network'
            WHEN ip SIMILAR TO '([0-9A-Fa-f]*:){2}[0-9A-Fa-f:.]*' THEN 'ipv6'
            WHEN ip SIMILAR TO '[0-9.]+' THEN 'bad_numbers'
            WHEN ip SIMILAR TO '[0-9A-Za-z.-]+' THEN 'host_name'
            ELSE 'other' END AS kind,
       count(*) AS requests,
       count(*) FILTER (
           trim(split_part(ip, ',', 1), white_space) SIMILAR TO
           '(::ffff:)?((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(:[0-9]+)?'
       ) AS repairable
FROM (
    SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS white_space, trim(ip, white_space) AS bare
    FROM requests WHERE ip_num IS NULL
)
GROUP BY 1, 2
