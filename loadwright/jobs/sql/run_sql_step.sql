SELECT CASE WHEN amount >= 0 THEN 'regular' ELSE 'review' END AS bucket, partner_no, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_sum, flow_run_id, CAST(-2 AS BIGINT) AS step_run_id
FROM staged_orders
WHERE flow_run_id = (SELECT flow_run_id FROM staged_orders GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)
GROUP BY ALL
