SELECT request_id, created_on, (row_number() OVER (ORDER BY created_on, request_id) + 99) // 100 AS purge_no
FROM web_requests WHERE created_on < TIMESTAMP '2024-04-02'
