-- The run of each flow whose step started last.
(
    SELECT flow_id, flow_run_id, start_time AS last_step_start FROM step_runs
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY start_time DESC, flow_run_id DESC) = 1
)
