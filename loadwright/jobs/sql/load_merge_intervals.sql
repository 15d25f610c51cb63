WITH runs AS (
    SELECT flow_run_id AS run_id, min(start_time) AS run_start,
           max(coalesce(end_time, start_time + to_seconds(timeout_seconds))) AS run_end
    FROM step_runs GROUP BY flow_run_id
), pairs AS (
    SELECT request_id, run_id, run_end
    FROM web_requests JOIN runs ON created_on BETWEEN run_start AND run_end
    WHERE flow_run_id IS NULL OR flow_run_id = run_id
)
SELECT request_id, CASE WHEN count(run_id) = 1 THEN min(run_id) ELSE min(flow_run_id) END AS flow_run_id, created_on,
       CASE WHEN count(run_id) = 1 THEN min(run_end) END AS run_end, count(run_id) AS matches,
       CASE count(run_id) WHEN 0 THEN 'kept' WHEN 1 THEN 'updated' ELSE 'conflict' END AS action
FROM web_requests LEFT JOIN pairs USING (request_id) GROUP BY request_id, created_on
UNION ALL
SELECT NULL, run_id, run_start, run_end, 0, 'inserted' FROM runs ANTI JOIN pairs USING (run_id)
