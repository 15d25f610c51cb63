WITH invalid AS (
    SELECT flow_run_id, CASE WHEN bool_or(invalidated_flag = 1) THEN 'invalidated'
                             WHEN bool_or(error_flag = 1) THEN 'error' ELSE 'unfinished' END AS cause
    FROM step_runs GROUP BY flow_run_id HAVING NOT {{run_is_valid}}
)
SELECT order_no, o.flow_run_id, cause, start_time AS step_start, step_name, flow_name
FROM purchase_orders o
JOIN invalid USING (flow_run_id)
LEFT JOIN step_runs r USING (step_run_id)
LEFT JOIN flow_steps s USING (step_id)
LEFT JOIN flows f ON f.flow_id = r.flow_id
