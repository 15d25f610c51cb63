SELECT step_id, flow_id, step_sequence AS old_sequence,
       CAST(row_number() OVER (PARTITION BY flow_id ORDER BY step_sequence NULLS LAST, step_id) - 1 AS INTEGER)
           AS new_sequence
FROM flow_steps
