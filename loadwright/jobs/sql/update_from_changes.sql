WITH changes AS (
    SELECT order_no, max(quantity) AS quantity, max(loaded_on) AS modified_on
    FROM staged_orders WHERE status = 'delivered' GROUP BY order_no
)
SELECT order_no, c.quantity, t.amount, 'delivered' AS status, c.modified_on, true AS was_updated
FROM purchase_orders t JOIN changes c USING (order_no)
UNION ALL
SELECT order_no, quantity, amount, status, modified_on, false FROM purchase_orders ANTI JOIN changes USING (order_no)
