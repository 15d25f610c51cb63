SELECT flow_run_id, step_run_id, step_id, step_kind, {{seconds: end_time - start_time}} AS actual_seconds
FROM step_runs JOIN flow_steps USING (step_id)
WHERE success_flag = 1 AND end_time IS NOT NULL
QUALIFY rank() OVER (PARTITION BY flow_run_id ORDER BY actual_seconds DESC) = 1
