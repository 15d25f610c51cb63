WITH words AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY id) AS own_terms
    FROM words WHERE NOT is_item GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS all_documents, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT item_id, doc_id,
           CAST(sum(CAST(floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1))) AS BIGINT)
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * own_terms * all_documents // all_terms))))
               AS BIGINT) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM words WHERE is_item) JOIN postings USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
