WITH RECURSIVE unused AS (SELECT flow_id FROM flows ANTI JOIN step_runs USING (flow_id)),
gone AS (
    SELECT step_id, disabled_flag FROM flow_steps WHERE disabled_flag = 1 OR flow_id IN (FROM unused)
    UNION
    SELECT s.step_id, s.disabled_flag FROM gone g JOIN flow_steps s ON s.parent_step_id = g.step_id
)
SELECT 'flows' AS table_name, flow_id AS row_id, 'selected' AS cause FROM unused
UNION ALL
SELECT 'flow_steps', step_id, if(disabled_flag = 1, 'selected', 'cascade') FROM gone
UNION ALL
SELECT 'endpoints', endpoint_id, 'cascade' FROM endpoints JOIN unused USING (flow_id)
WHERE endpoint_kind IN ('IN', 'OUT')
