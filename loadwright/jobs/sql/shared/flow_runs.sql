-- One row per flow run.
(
    SELECT flow_run_id, flow_id, count(*) AS steps_started, sum(success_flag + error_flag)::BIGINT AS steps_run,
           sum(error_flag)::BIGINT AS errors, sum(disabled_flag)::BIGINT AS steps_disabled,
           sum(skipped_flag)::BIGINT AS steps_skipped, sum(invalidated_flag)::BIGINT AS steps_invalidated,
           count(*) FILTER (deadline >= TIMESTAMP '2024-07-01') AS steps_running,
           count(*) FILTER (deadline < TIMESTAMP '2024-07-01') AS steps_timed_out,
           {{run_is_valid}}::INTEGER AS valid_flag, (valid_flag * sum(result_count))::BIGINT AS valid_rows,
           min(s.start_time) AS start_time, max(s.end_time) AS end_time,
           {{seconds: max(s.end_time) - min(s.start_time)}} AS duration_seconds, max(error_message) AS error_message
    FROM (SELECT *, CASE WHEN success_flag = 0 AND end_time IS NULL THEN start_time + to_seconds(timeout_seconds) END
                    AS deadline
          FROM step_runs) s
    GROUP BY flow_run_id, flow_id
)
