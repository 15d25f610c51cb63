WITH loaded AS (FROM staged_orders WHERE order_no IS NOT NULL)
SELECT order_no, external_ref, quantity, amount, internal_note, flow_run_id
FROM purchase_orders t
WHERE NOT EXISTS (FROM loaded WHERE order_no = t.order_no)
    AND NOT EXISTS (FROM loaded WHERE external_ref = t.external_ref)
UNION ALL
SELECT order_no, external_ref, quantity, amount, NULL, -1
FROM loaded s
WHERE NOT EXISTS (FROM loaded WHERE order_no = s.order_no AND stage_id > s.stage_id)
  AND NOT EXISTS (FROM loaded WHERE external_ref = s.external_ref AND stage_id > s.stage_id)
