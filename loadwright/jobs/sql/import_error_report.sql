WITH judged AS (
    SELECT request_id, row_no,
           CASE WHEN coalesce(number_text, '') = '' THEN 'Number missing'
                WHEN date_text IS NOT NULL AND {{day: date_text}} IS NULL THEN 'Bad date'
                WHEN NOT EXISTS (FROM partners WHERE partner_no = partner_text) THEN 'Unknown partner ' || partner_text
           END AS error
    FROM {{order_records}}
), faulty AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS faults FROM judged WHERE error IS NOT NULL
)
SELECT request_id, 'error' AS note_kind, min(row_no) AS first_row_no, error AS message, count(*) AS row_count,
       NULL AS row_numbers
FROM faulty GROUP BY request_id, error, if(faults <= 5, row_no, NULL)
UNION ALL
SELECT request_id, 'skipped', min(row_no), 'Rows skipped', count(*), string_agg(row_no::VARCHAR, ',' ORDER BY row_no)
FROM faulty GROUP BY request_id
UNION ALL
SELECT request_id, 'success', min(row_no), 'Import done', count(*), NULL
FROM judged WHERE error IS NULL GROUP BY request_id
UNION ALL
SELECT request_id, 'failure', min(row_no), 'Import failed', count(*), NULL
FROM judged GROUP BY request_id HAVING count(error) = count(*)
