SELECT order_no, order_date, amount, status, internal_note, flow_run_id, step_run_id FROM purchase_orders
UNION ALL
SELECT order_no, order_date, amount, status, NULL, -1, -2
FROM staged_orders
WHERE status IN ('confirmed', 'delivered') AND coalesce(modified_on >= TIMESTAMP '2024-03-01', true)
