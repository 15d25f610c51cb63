WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY flow_run_id ORDER BY stage_id) - 1 AS row_no FROM staged_orders
), failures AS (
    SELECT 'negative_amount' AS check_name, * FROM numbered WHERE amount < 0
    UNION ALL SELECT 'early_delivery', * FROM numbered WHERE delivery_date < order_date
    UNION ALL SELECT 'missing_author', * FROM numbered WHERE coalesce(author, '') = ''
)
SELECT flow_run_id, check_name, count(*) AS row_count, list(row_no ORDER BY row_no) AS row_numbers,
       list(stage_id ORDER BY row_no)[:10] AS sample_stage_ids, list(order_no ORDER BY row_no)[:10] AS sample_order_nos
FROM failures GROUP BY flow_run_id, check_name
