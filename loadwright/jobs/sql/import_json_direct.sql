SELECT request_id, row_no, number_text AS order_no, date_text AS order_date, partner_text AS partner_no,
       amount_text AS amount,
       CASE WHEN json_type(record, '$.Tags') = 'ARRAY' THEN (record ->> '$.Tags')[2:-2]
            ELSE record ->> '$.Tags' END AS tags,
       flow_run_id, 'web' AS origin, 'web/' || coalesce(number_text, '') AS label
FROM {{order_records}}
