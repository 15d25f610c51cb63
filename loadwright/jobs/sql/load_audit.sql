WITH batches AS (
    SELECT s.flow_run_id, count(*) AS reads, count(DISTINCT nullif(s.order_no, '')) AS writes,
           count(DISTINCT nullif(t.order_no, '')) AS updates, count(*) - count(nullif(s.order_no, '')) AS errors,
           max(s.modified_on) AS latest
    FROM staged_orders s LEFT JOIN purchase_orders t ON t.order_no = s.order_no
    GROUP BY s.flow_run_id
)
SELECT flow_run_id, reads AS count_reads, writes AS count_writes, writes - updates AS count_creates,
       updates AS count_updates, CAST(0 AS BIGINT) AS count_deletes, errors AS count_errors,
       reads - writes - errors AS count_warnings, CAST(writes > 0 AS INTEGER) AS success_flag,
       CASE WHEN writes > 0 THEN latest END AS increment_value
FROM batches
