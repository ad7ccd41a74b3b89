-- Looks up every window of every document, which winnowing avoids.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT
        is_item, id, size,
        unnest(range(len(words) - size + 1)) AS place,
        unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS passage
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT document.id, item.id AS item_id, unnest(range(document.place, document.place + document.size)) AS word
    FROM windows AS document JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT document.is_item
)
SELECT
    id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(ifnull(string_agg(DISTINCT item_id::text, ',' ORDER BY item_id::text), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
