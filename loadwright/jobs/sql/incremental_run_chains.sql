WITH RECURSIVE chains AS (
    SELECT step_run_id, step_run_id AS base_step_run_id, 0 AS hops, CAST(result_count AS BIGINT) AS rows_since_base,
           false AS rests_on_invalid, invalidated_flag = 1 AS is_invalid
    FROM step_runs s WHERE NOT EXISTS (FROM step_runs WHERE step_run_id = s.after_step_run_id)
    UNION ALL
    SELECT s.step_run_id, base_step_run_id, hops + 1, rows_since_base + result_count, rests_on_invalid OR is_invalid,
           invalidated_flag = 1
    FROM chains c JOIN step_runs s ON s.after_step_run_id = c.step_run_id
)
SELECT step_run_id, base_step_run_id, hops, rows_since_base, rests_on_invalid
FROM step_runs LEFT JOIN chains USING (step_run_id) WHERE incremental_flag = 1
