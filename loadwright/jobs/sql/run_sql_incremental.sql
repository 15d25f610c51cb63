WITH marks AS (
    SELECT *, (SELECT max(modified_on) FROM staged_orders WHERE loaded_on < clock) AS to_mark FROM {{clocks}}
), runs AS (
    SELECT *, lag(to_mark) OVER (ORDER BY run_no) AS from_mark FROM marks
)
SELECT stage_id, order_no, amount, run_no, from_mark, to_mark
FROM staged_orders, runs
WHERE loaded_on < clock AND modified_on <= to_mark AND (from_mark IS NULL OR modified_on > from_mark)
