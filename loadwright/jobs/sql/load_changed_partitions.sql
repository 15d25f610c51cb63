WITH winners AS (
    SELECT order_no, order_date, amount, status,
           CASE WHEN loaded_on < '2024-06-01' THEN 1 WHEN loaded_on < '2024-06-24' THEN 2 ELSE 3 END AS run_no
    FROM staged_orders WHERE order_no <> ''
    QUALIFY row_number() OVER (PARTITION BY order_no, run_no ORDER BY stage_id DESC) = 1
), versions AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           lead(run_no) OVER (PARTITION BY order_no ORDER BY run_no) AS replaced_in
    FROM (FROM winners UNION ALL SELECT order_no, order_date, amount, status, 0 FROM purchase_orders)
)
SELECT order_no, order_month, v.order_date, v.amount, v.status, internal_note, run_no AS row_run_no,
       max(coalesce(replaced_in, run_no)) OVER (PARTITION BY order_month) AS partition_run_no
FROM versions v LEFT JOIN purchase_orders USING (order_no)
QUALIFY replaced_in IS NULL AND partition_run_no >= 0
