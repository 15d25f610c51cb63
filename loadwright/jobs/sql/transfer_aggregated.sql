SELECT partner_no, CAST(date_trunc('month', order_date) AS DATE) AS order_month, currency, count(*) AS row_count,
       count(*) FILTER (status = 'delivered') AS delivered_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_sum,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS amount_avg, min(amount) AS amount_min, max(amount) AS amount_max,
       string_agg(DISTINCT status, ',' ORDER BY status) AS statuses
FROM staged_orders GROUP BY ALL
