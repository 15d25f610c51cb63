WITH counted AS (
    SELECT flow_run_id, count(*) AS rows_in, count(*) FILTER (amount < 0) AS negative_amount_hits,
           count(*) FILTER (coalesce(amount, 0) >= 0 AND coalesce(order_no, '') = '') AS missing_number_hits,
           count(*) FILTER (coalesce(amount, 0) >= 0 AND delivery_date < order_date) AS early_delivery_hits,
           rows_in - negative_amount_hits AS rows_left
    FROM staged_orders GROUP BY flow_run_id
)
SELECT *, CASE WHEN rows_left = 0 THEN 'no_rows_left' WHEN missing_number_hits > 0 THEN 'stopped' ELSE 'passed' END
          AS verdict,
       if(verdict = 'passed', rows_left, 0) AS rows_written
FROM counted
