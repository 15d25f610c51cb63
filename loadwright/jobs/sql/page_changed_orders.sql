SELECT order_no, modified_on, amount, status FROM purchase_orders ORDER BY modified_on DESC,
       order_no LIMIT 100 OFFSET 100
