SELECT request_id, row_no, number_text AS order_no, if(created_on < '2024-04-01', 1, 2) AS run_no
FROM {{order_records}} ANTI JOIN {{inconsistencies}} USING (request_id, row_no)
WHERE json_type(record, '$.Number') = 'VARCHAR' AND number_text <> ''
