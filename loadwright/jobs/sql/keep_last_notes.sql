SELECT note_id, flow_run_id, row_number() OVER (PARTITION BY flow_run_id ORDER BY created_on, note_id) AS ordering_id,
       message
FROM step_notes WHERE flow_run_id IS NOT NULL
QUALIFY ordering_id > count(*) OVER (PARTITION BY flow_run_id) - 500
