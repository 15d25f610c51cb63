WITH lists AS (
    SELECT note_id, flow_run_id, json_extract(context, '$.affected_rows.row_numbers') AS sent,
           json_extract(context, '$.affected_rows_current.row_numbers') AS mapped
    FROM (SELECT *, {{valid_json: context_data}} AS context FROM step_notes)
)
SELECT note_id, flow_run_id,
       CASE WHEN json_type(sent) = 'ARRAY' THEN nullif({{list_text: sent}}, '') END AS row_numbers,
       CASE WHEN json_type(mapped) = 'ARRAY' THEN nullif({{list_text: mapped}}, '') END AS row_numbers_current
FROM lists WHERE json_type(sent) = 'ARRAY' OR json_type(mapped) = 'ARRAY'
