-- The three runs of a backfill.
(VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP '2024-07-01')) AS clocks (run_no, clock)
