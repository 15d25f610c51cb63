WITH counted AS (
    SELECT request_id, count(row_no) AS records, count(*) FILTER (fault = 'negative_amount') AS removed,
           count(*) FILTER (fault <> 'negative_amount') AS errors, bool_or(has_duplicates) AS has_duplicates
    FROM web_requests LEFT JOIN {{judged_orders}} USING (request_id)
    GROUP BY request_id
)
SELECT request_id, records, removed, errors,
       CASE WHEN records = 0 THEN 'no_content' WHEN has_duplicates THEN 'duplicate_keys'
            WHEN removed = records THEN 'no_rows_left' WHEN errors > 0 THEN 'row_errors' ELSE 'loaded' END AS verdict,
       CASE WHEN verdict = 'loaded' THEN records - removed ELSE 0 END AS written
FROM counted
