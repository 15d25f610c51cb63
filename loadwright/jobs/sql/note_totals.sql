SELECT CASE grouping(flow_run_id, message_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'run' ELSE 'all' END AS total_level,
       flow_run_id, message_type, count(*) AS notes,
       coalesce(sum(COLUMNS('count_(reads|writes|creates|updates|deletes|errors)')), 0)::BIGINT
FROM step_notes GROUP BY ROLLUP (flow_run_id, message_type)
