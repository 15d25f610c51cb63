WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY step_sequence NULLS LAST, step_id) AS place FROM flow_steps
), tree AS (
    SELECT step_id, flow_id, 0 AS depth, [step_id] AS path, [place] AS places, disabled_flag <> 1 AS is_active
    FROM ranked WHERE parent_step_id IS NULL
    UNION ALL
    SELECT s.step_id, t.flow_id, depth + 1, path || [s.step_id], places || [place], is_active AND disabled_flag <> 1
    FROM tree t JOIN ranked s ON s.parent_step_id = t.step_id
)
SELECT step_id, flow_id, depth, path, CAST(row_number() OVER (PARTITION BY flow_id ORDER BY places) AS INTEGER)
           AS run_pos,
       is_active
FROM tree
