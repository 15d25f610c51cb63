WITH source AS (
    FROM staged_orders WHERE order_no <> '' QUALIFY stage_id = max(stage_id) OVER (PARTITION BY order_no)
), pairs AS (
    SELECT t.order_no, s.stage_id FROM purchase_orders t JOIN source s USING (order_no)
    UNION
    SELECT t.order_no, s.stage_id
    FROM purchase_orders t JOIN source s USING (external_ref) WHERE abs(t.order_date - s.order_date) <= 7
), counted AS (
    SELECT order_no, count(*) AS matches, min(stage_id) AS stage_id FROM pairs GROUP BY order_no
)
SELECT t.order_no, t.external_ref, CASE WHEN matches = 1 THEN s.quantity ELSE t.quantity END AS quantity,
       CASE WHEN matches = 1 THEN s.amount ELSE t.amount END AS amount, coalesce(matches, 0) AS matches,
       CASE WHEN matches IS NULL THEN 'kept' WHEN matches = 1 THEN 'updated' ELSE 'conflict' END AS action
FROM purchase_orders t LEFT JOIN counted c USING (order_no) LEFT JOIN source s ON s.stage_id = c.stage_id
UNION ALL
SELECT order_no, external_ref, quantity, amount, 0, 'inserted' FROM source ANTI JOIN pairs USING (stage_id)
