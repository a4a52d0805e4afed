-- Every window of every item, compared with the words that follow every place in every document.
WITH split AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), runs AS (
    SELECT is_item, id, len(words) AS total, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') || ' ' FOR i IN range(1, len(words) + 1)])
               AS run
    FROM split
), windows AS (
    SELECT id, run, least(total, 13) AS width FROM runs
    WHERE is_item AND place <= greatest(total - 12, 1)
), hits AS (
    SELECT r.id, w.id AS item_id, unnest(range(place, place + width)) AS word
    FROM runs r JOIN windows w ON r.run = w.run WHERE NOT is_item
    UNION ALL
    SELECT r.id, w.id, unnest(range(place, place + width))
    FROM runs r JOIN windows w ON starts_with(r.run, w.run) WHERE NOT is_item AND width < 13
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
