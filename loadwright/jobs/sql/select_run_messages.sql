WITH runs AS (
    SELECT DISTINCT flow_run_id FROM step_runs JOIN flow_steps USING (step_id) WHERE step_kind = 'json_import'
), counted AS (
    SELECT flow_run_id, count(request_id) AS messages, CASE WHEN messages = 1 THEN min(request_id) END AS only_id
    FROM runs LEFT JOIN web_requests USING (flow_run_id) GROUP BY flow_run_id
)
SELECT c.flow_run_id, messages,
       CASE WHEN messages = 0 THEN 'missing' WHEN messages > 1 THEN 'ambiguous'
            WHEN http_body IS NOT NULL AND content_type
                = 'application/json' THEN 'ready' ELSE 'no_content' END AS state,
       request_id, CAST(length(http_body) AS INTEGER) AS body_length
FROM counted c LEFT JOIN web_requests ON request_id = only_id
