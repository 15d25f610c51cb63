WITH intake AS (
    SELECT 'request' AS intake_kind, request_id AS intake_id, flow_run_id FROM web_requests
    UNION ALL SELECT 'upload', upload_id, flow_run_id FROM file_uploads
), runs AS (
    SELECT flow_run_id, sum(error_flag)::BIGINT AS failed_steps, {{run_is_valid}} AS run_valid,
           {{seconds: max(end_time) - min(start_time)}} AS duration_seconds
    FROM step_runs GROUP BY flow_run_id
)
SELECT intake_kind, intake_id, flow_run_id, failed_steps, run_valid, duration_seconds,
       coalesce(sum(count_reads), 0)::BIGINT AS count_reads, coalesce(sum(count_writes), 0)::BIGINT AS count_writes,
       coalesce(sum(count_errors), 0)::BIGINT AS count_errors
FROM intake LEFT JOIN runs USING (flow_run_id) LEFT JOIN step_notes USING (flow_run_id) GROUP BY ALL
