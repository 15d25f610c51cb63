WITH marked AS (
    SELECT *, coalesce(status = 'open' AND order_date < DATE '2024-04-02', false) AS was_updated FROM purchase_orders
)
SELECT order_no, status, amount, internal_note, modified_on, was_updated FROM marked WHERE NOT was_updated
UNION ALL
SELECT order_no, 'cancelled', -amount, 'was open', TIMESTAMP '2024-07-01', true FROM marked WHERE was_updated
