WITH latest AS (
    FROM step_runs WHERE success_flag = 1 AND invalidated_flag = 0
    QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY start_time DESC, step_run_id DESC) = 1
)
SELECT step_id, step_run_id, start_time, {{valid_json: result_json}} ->> '$.increment_value' AS increment_value
FROM (SELECT DISTINCT step_id FROM step_runs) LEFT JOIN latest USING (step_id)
