WITH errors AS (
    SELECT flow_run_id, stage_id,
           CASE WHEN coalesce(order_no, '') = '' THEN 'Order number missing'
                WHEN {{unknown_partner: partner_no}} THEN 'Unknown partner ' || partner_no
                WHEN quantity <= 0 THEN 'Quantity not positive' END AS message
    FROM staged_orders
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY flow_run_id) AS in_run FROM errors WHERE message IS NOT NULL
)
SELECT flow_run_id, min(stage_id) AS first_stage_id, message, count(*) AS row_count, true AS is_grouped
FROM sized WHERE in_run > 5 GROUP BY flow_run_id, message
UNION ALL
SELECT flow_run_id, stage_id, message, 1, false FROM sized WHERE in_run <= 5
