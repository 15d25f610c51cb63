SELECT stage_id, order_no, amount, status, CAST(date_trunc('month', loaded_on) AS DATE) AS load_month,
       CASE WHEN loaded_on < '2024-03-01' THEN 1 WHEN loaded_on < '2024-05-01' THEN 2 ELSE 3 END AS run_no
FROM staged_orders WHERE loaded_on < '2024-07-01'
