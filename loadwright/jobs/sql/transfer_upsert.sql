WITH winners AS (
    FROM staged_orders QUALIFY stage_id = max(stage_id) OVER (PARTITION BY order_no, external_ref)
)
SELECT w.order_no, w.external_ref, w.quantity, w.amount, w.status, t.internal_note, CAST(-1 AS BIGINT) AS flow_run_id,
       CASE WHEN t.order_no IS NULL THEN 'created' ELSE 'updated' END AS action
FROM winners w
LEFT JOIN purchase_orders t ON t.order_no = w.order_no AND t.external_ref IS NOT DISTINCT FROM w.external_ref
UNION ALL
SELECT order_no, external_ref, quantity, amount, status, internal_note, flow_run_id, 'kept'
FROM purchase_orders t
ANTI JOIN winners w ON t.order_no = w.order_no AND t.external_ref IS NOT DISTINCT FROM w.external_ref
