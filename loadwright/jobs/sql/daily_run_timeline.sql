SELECT CAST(start_time AS DATE) AS start_date, count(*) AS runs, sum(valid_flag)::BIGINT AS valid_runs,
       runs - valid_runs AS invalid_runs, sum(valid_rows)::BIGINT AS valid_rows,
       avg(duration_seconds) AS avg_duration_seconds
FROM {{flow_runs}} WHERE start_time >= TIMESTAMP '2024-06-01' GROUP BY start_date
