WITH winners AS (
    FROM staged_orders WHERE order_no IS NOT NULL QUALIFY stage_id = max(stage_id) OVER (PARTITION BY order_no)
)
SELECT order_no, w.quantity, w.amount, w.status, t.partner_id, t.internal_note,
       CAST(-1 AS BIGINT) AS flow_run_id, CAST(-2 AS BIGINT) AS step_run_id
FROM winners w LEFT JOIN purchase_orders t USING (order_no)
UNION ALL
SELECT order_no, quantity, amount, status, partner_id, internal_note, flow_run_id, step_run_id
FROM purchase_orders ANTI JOIN winners USING (order_no)
