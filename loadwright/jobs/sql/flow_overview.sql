SELECT flow_id, flow_name, flow_version,
       (SELECT count(*) FROM flow_steps s WHERE s.flow_id = f.flow_id) AS step_count,
       (SELECT coalesce(sum(disabled_flag), 0)::BIGINT FROM flow_steps s WHERE s.flow_id = f.flow_id) AS disabled_steps,
       (SELECT count(*) FROM endpoints e WHERE e.flow_id = f.flow_id AND endpoint_kind IN ('IN', 'OUT')) AS route_count,
       flow_run_id AS latest_run_id, start_time AS latest_start, errors AS latest_errors, valid_flag = 1 AS latest_valid
FROM flows f LEFT JOIN {{latest_runs}} USING (flow_id) LEFT JOIN {{flow_runs}} USING (flow_id, flow_run_id)
