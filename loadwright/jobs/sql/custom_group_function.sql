WITH RECURSIVE queued AS (
    SELECT order_no, partner_id, amount, credit_limit,
           row_number() OVER (PARTITION BY partner_id ORDER BY order_date NULLS LAST, order_no) AS place
    FROM purchase_orders LEFT JOIN partners USING (partner_id)
), decided(order_no, partner_id, amount, decision, credit_left, place) AS (
    SELECT CAST(NULL AS TEXT), partner_id, CAST(NULL AS DECIMAL(18, 2)), '', CAST(credit_limit AS DECIMAL(28, 2)),
           CAST(0 AS BIGINT)
    FROM partners WHERE credit_limit IS NOT NULL
    UNION ALL
    SELECT q.order_no, q.partner_id, q.amount, if(coalesce(q.amount, 0) <= credit_left, 'released', 'held'),
           credit_left - if(q.amount <= credit_left, q.amount, 0), q.place
    FROM decided d JOIN queued q ON q.partner_id = d.partner_id AND q.place = d.place + 1
)
SELECT * EXCLUDE (place) FROM decided WHERE place > 0
UNION ALL
SELECT order_no, partner_id, amount, 'unchecked', NULL FROM queued WHERE credit_limit IS NULL
