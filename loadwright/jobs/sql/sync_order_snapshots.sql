WITH runs (run_no, clock) AS (
    VALUES (1, TIMESTAMP '2024-06-24'), (2, TIMESTAMP '2024-07-01'), (3, TIMESTAMP '2024-07-01')
), snapshots AS (
    SELECT run_no, order_no, order_date, amount, status
    FROM staged_orders JOIN runs ON loaded_on < clock WHERE order_no <> ''
    QUALIFY row_number() OVER (PARTITION BY order_no, run_no ORDER BY stage_id DESC) = 1
), changes AS (
    SELECT * FROM snapshots
    WINDOW history AS (PARTITION BY order_no ORDER BY run_no)
    QUALIFY lag(run_no) OVER history IS NULL
         OR lag(order_date) OVER history IS DISTINCT FROM order_date
         OR lag(amount) OVER history IS DISTINCT FROM amount
         OR lag(status) OVER history IS DISTINCT FROM status
), versions AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           lead(run_no) OVER (PARTITION BY order_no ORDER BY run_no) AS replaced_in
    FROM changes
)
SELECT order_no, order_date, amount, status, order_month, run_no AS row_run_no,
       max(coalesce(replaced_in, run_no)) OVER (PARTITION BY order_month) AS partition_run_no
FROM versions
QUALIFY replaced_in IS NULL AND partition_run_no > 0
