WITH failed AS (
    SELECT request_id, (SELECT coalesce(max(flow_run_id), 0) FROM web_requests)
                       + row_number() OVER (ORDER BY request_id) AS new_run_id
    FROM web_requests
    WHERE request_id IN (SELECT request_id FROM request_events GROUP BY 1
                         HAVING last(status ORDER BY event_time, event_id) = 70)
)
SELECT number_text AS order_no, request_id, {{money: amount_text}} AS amount, record ->> '$.Status' AS status,
       CASE WHEN number_text IN (SELECT order_no FROM purchase_orders) THEN 'updated' ELSE 'created' END AS action,
       new_run_id
FROM {{order_records}} JOIN failed USING (request_id)
WHERE number_text <> '' AND (amount_text IS NULL OR {{is_number: amount_text}})
QUALIFY row_number() OVER (PARTITION BY number_text ORDER BY created_on DESC, request_id DESC, row_no DESC) = 1
