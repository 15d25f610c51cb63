SELECT flow_run_id, flow_id, flow_name || if(flow_version <> '', ' [' || flow_version || ']', '') AS label, start_time,
       CASE WHEN errors > 0 THEN 'error' WHEN steps_timed_out > 0 THEN 'timed_out' WHEN steps_running > 0 THEN 'running'
            WHEN steps_invalidated > 0 THEN 'invalidated' ELSE 'success' END AS status
FROM {{flow_runs}} LEFT JOIN flows USING (flow_id)
