WITH runs AS (
    SELECT *, lag(clock) OVER (ORDER BY run_no) - INTERVAL 60 MINUTE AS mark FROM {{clocks}}
)
SELECT order_no, stage_id, amount, status, min(run_no) OVER (PARTITION BY order_no) AS first_run_no,
       run_no AS last_run_no
FROM staged_orders, runs
WHERE order_no <> '' AND loaded_on < clock AND (mark IS NULL OR modified_on >= mark)
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY run_no DESC, stage_id DESC) = 1
