SELECT order_no, quantity, amount, status, internal_note, flow_run_id, false AS inserted FROM purchase_orders
UNION ALL
SELECT order_no, quantity, amount, status, NULL, -1, true
FROM staged_orders ANTI JOIN purchase_orders USING (order_no)
WHERE order_no IS NOT NULL
QUALIFY stage_id = min(stage_id) OVER (PARTITION BY order_no)
