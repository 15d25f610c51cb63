WITH runs (run_no, clock, read_from) AS (
    VALUES (1, TIMESTAMP '2024-03-01', NULL), (2, TIMESTAMP '2024-05-01', TIMESTAMP '2024-03-01'),
           (3, TIMESTAMP '2024-06-01', TIMESTAMP '2024-03-01'), (4, TIMESTAMP '2024-07-01', NULL)
), reads AS (
    SELECT run_no AS read_in, min(run_no) OVER (PARTITION BY stage_id) AS created_in
    FROM staged_orders, runs WHERE loaded_on < clock AND (read_from IS NULL OR modified_on >= read_from)
)
SELECT run_no, read_from, (SELECT count(*) FROM reads WHERE read_in = run_no) AS rows_read,
       (SELECT count(*) FROM reads WHERE read_in = run_no AND created_in = run_no) AS rows_created,
       (SELECT count(*) FROM reads WHERE read_in = created_in AND created_in <= run_no) AS target_rows
FROM runs
