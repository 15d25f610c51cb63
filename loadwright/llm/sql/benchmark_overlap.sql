-- Every stretch of every document, of each length that a window has, is compared with the windows.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), stretches AS MATERIALIZED (
    SELECT doc, is_item, id, place,
        list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT DISTINCT id AS item_id, len(words) AS size, words FROM stretches WHERE is_item AND (place = 1 OR len(words) = 10)
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc, place, size, words[:size] AS words FROM stretches, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (size, words)
)
SELECT any_value(id) AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc)
WHERE NOT is_item
GROUP BY doc
