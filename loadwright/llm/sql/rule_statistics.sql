-- The rule statistics and the base rules. The forest's verdict cannot be stated in SQL.
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT *,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words WINDOW text AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, count(DISTINCT place + step) AS n
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, triple) > 1), range(3) AS steps(step)
    GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc)
