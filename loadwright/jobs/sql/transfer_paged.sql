SELECT stage_id, order_no, modified_on, amount,
       -least((row_number() OVER (ORDER BY modified_on DESC NULLS LAST, stage_id) - 1)
              // ((count(*) OVER () + 3) // 4) + 1, 3) AS load_run_id
FROM staged_orders
