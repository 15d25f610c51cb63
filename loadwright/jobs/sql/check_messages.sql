WITH remaining AS (FROM staged_orders WHERE amount IS NULL OR amount >= 0)
SELECT stage_id, 'negative_amount' AS check_name, flow_run_id, 'error' AS severity,
       concat('Order ', order_no, ' has amount ', amount, ' (REMOVED)') AS message
FROM staged_orders WHERE amount < 0
UNION ALL
SELECT stage_id, 'early_delivery', flow_run_id, 'warning',
       concat('Delivery ', delivery_date, ' precedes ', order_date, ' (Marked as INVALID)')
FROM remaining WHERE delivery_date < order_date
UNION ALL
SELECT stage_id, 'bad_quantity', flow_run_id, 'warning',
       concat('Order ', order_no, ' has quantity ', quantity, ' (Marked as INVALID)')
FROM remaining WHERE quantity <= 0
