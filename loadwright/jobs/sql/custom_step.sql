WITH shares AS (
    SELECT *, CAST(amount::DECIMAL(38, 2) * 100 AS HUGEINT) // 3 * 0.01 AS share
    FROM purchase_orders WHERE amount IS NOT NULL
)
SELECT order_no, instalment_no, CAST(if(instalment_no < 3, share, amount - 2 * share) AS DECIMAL(18, 2)) AS amount,
       order_date + 30 * instalment_no AS due_date, CAST(-1 AS BIGINT) AS flow_run_id
FROM shares, (VALUES (1), (2), (3)) AS numbers (instalment_no)
