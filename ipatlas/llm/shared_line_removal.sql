WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
keyed AS (
    SELECT *, translate(
                  regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
              ) AS key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split)
),
shared AS (
    SELECT key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 20)
    GROUP BY key HAVING count(*) >= 3
),
judged AS (SELECT keyed.*, keeper IS NULL OR keeper IS NOT DISTINCT FROM doc_id AS stays FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
