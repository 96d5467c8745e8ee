WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
words AS (SELECT row_no, is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS at_word FROM texts),
stretches AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
),
windows AS (
    SELECT DISTINCT coalesce(id::VARCHAR, '') AS item, word, ahead
    FROM stretches WHERE is_item AND len(ahead) = least(n, 10)
),
hits AS (
    SELECT s.row_no, w.item, s.at_word + unnest(range(len(w.ahead))) AS hit_word
    FROM stretches s JOIN windows w ON s.word = w.word
    WHERE NOT s.is_item AND s.ahead[1:len(w.ahead)] = w.ahead
)
SELECT id AS doc_id, n_words, count(DISTINCT hit_word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT row_no, id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (row_no)
GROUP BY row_no, id, n_words
