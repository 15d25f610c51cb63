WITH source AS (
    FROM staged_orders WHERE order_no <> '' AND modified_on >= TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY modified_on DESC, stage_id DESC) = 1
)
SELECT s.order_no, s.quantity, s.amount, {{ascii_lower: trim(s.status, ' ')}} AS status, t.internal_note,
       CAST(-1 AS BIGINT) AS flow_run_id, CAST(-2 AS BIGINT) AS step_run_id,
       CASE WHEN t.order_no IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM source s LEFT JOIN purchase_orders t ON t.order_no = s.order_no
UNION ALL
SELECT order_no, quantity, amount, status, internal_note, flow_run_id, step_run_id, 'kept'
FROM purchase_orders ANTI JOIN source USING (order_no)
