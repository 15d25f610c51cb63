SELECT outcome, count(*) AS records, count(DISTINCT request_id) AS messages,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM {{order_outcomes}} GROUP BY outcome
