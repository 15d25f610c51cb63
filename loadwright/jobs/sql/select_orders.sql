SELECT order_no, partner_id, order_date, amount, status, tags
FROM purchase_orders
WHERE status IN ('open', 'confirmed') AND order_date >= DATE '2024-04-02'
  AND (amount >= 1000 OR list_contains(string_split(tags, ','), 'return') OR partner_id IS NULL)
