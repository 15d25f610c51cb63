WITH runs AS (
    SELECT *, (SELECT max(loaded_on) FROM staged_orders WHERE loaded_on < clock) AS to_mark FROM {{clocks}}
), hits AS (
    SELECT stage_id, loaded_on, 'negative_amount' AS check_name,
           concat('Negative amount in order ', order_no) AS message
    FROM staged_orders WHERE amount < 0
    UNION ALL
    SELECT stage_id, loaded_on, 'unknown_partner', 'Unknown partner ' || partner_no
    FROM staged_orders WHERE {{unknown_partner: partner_no}}
)
SELECT stage_id, check_name, message, run_no, to_mark
FROM hits, runs WHERE loaded_on < clock
QUALIFY run_no = min(run_no) OVER (PARTITION BY stage_id)
