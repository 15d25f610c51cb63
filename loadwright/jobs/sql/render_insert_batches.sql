WITH rendered AS (
    SELECT flow_run_id, stage_id, (row_number() OVER (PARTITION BY flow_run_id ORDER BY stage_id) - 1) // 500 AS batch,
           '(' || {{text_literal: order_no}} || ', ' || coalesce(CAST(amount AS VARCHAR), 'NULL') || ', '
               || {{text_literal: author}} || ')' AS line
    FROM staged_orders
)
SELECT flow_run_id, CAST(batch AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS row_count,
       'INSERT INTO orders_in (order_no, amount, author) VALUES '
           || array_to_string(list(line ORDER BY stage_id), chr(10) || ',') AS statement
FROM rendered GROUP BY flow_run_id, batch
