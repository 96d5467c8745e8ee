WITH RECURSIVE uses AS (SELECT DISTINCT ip_num, visitor_id FROM requests
    WHERE ip_num IS NOT NULL AND visitor_id IS NOT NULL),
shared AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY ip_num) <= 10),
links AS (SELECT DISTINCT a.visitor_id AS src, b.visitor_id AS dst FROM shared a JOIN shared b USING (ip_num)),
reached (visitor_id, other) AS (
    SELECT visitor_id, visitor_id FROM uses UNION SELECT visitor_id, dst FROM reached JOIN links ON src = other
)
SELECT visitor_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY visitor_id
