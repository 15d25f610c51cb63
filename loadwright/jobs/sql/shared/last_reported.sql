-- The last readable date that the grouped order records give for a milestone.
last({{day: (record ->> '$.$1')}} ORDER BY created_on, request_id, row_no)
    FILTER ({{day: (record ->> '$.$1')}} IS NOT NULL)
