WITH numbered AS (
    SELECT stage_id, flow_run_id, order_no, row_number() OVER (PARTITION BY flow_run_id ORDER BY stage_id) - 1 AS row_no
    FROM staged_orders
)
SELECT *, count(*) OVER same_key AS copies, min(row_no) OVER same_key AS first_row_no
FROM numbered WHERE order_no <> ''
WINDOW same_key AS (PARTITION BY flow_run_id, order_no)
QUALIFY copies > 1
