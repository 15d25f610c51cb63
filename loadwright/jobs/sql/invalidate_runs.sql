WITH invalidated AS (FROM step_runs SEMI JOIN {{latest_runs}} USING (flow_id, flow_run_id)),
fallbacks AS (
    SELECT step_id, last(step_run_id ORDER BY start_time, step_run_id) AS fallback_step_run_id
    FROM step_runs ANTI JOIN invalidated USING (step_run_id)
    WHERE success_flag = 1 AND invalidated_flag = 0 GROUP BY step_id
)
SELECT step_run_id, flow_id, flow_run_id, step_id, invalidated_flag = 1 AS was_invalidated, fallback_step_run_id
FROM invalidated LEFT JOIN fallbacks USING (step_id)
