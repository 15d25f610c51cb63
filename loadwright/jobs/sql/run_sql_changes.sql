WITH newest AS (
    FROM staged_orders WHERE order_no <> '' QUALIFY stage_id = max(stage_id) OVER (PARTITION BY order_no)
), orders AS (
    SELECT order_no, partner_id, amount, status, internal_note, flow_run_id
    FROM purchase_orders WHERE order_no NOT IN (SELECT order_no FROM newest WHERE status = 'cancelled')
    UNION ALL
    SELECT order_no, (SELECT min(partner_id) FROM partners p WHERE p.partner_no = n.partner_no HAVING count(*) = 1),
           amount, status, NULL, -1
    FROM newest n WHERE status = 'open' AND order_no NOT IN (SELECT order_no FROM purchase_orders)
), judged AS (
    SELECT o.*, status = 'open'
                AND sum(amount) FILTER (status = 'open') OVER (PARTITION BY partner_id) > credit_limit AS is_held
    FROM orders o LEFT JOIN partners USING (partner_id)
)
SELECT order_no, partner_id, amount, if(is_held, 'on hold', status) AS status, internal_note,
       if(is_held, -1, flow_run_id) AS flow_run_id
FROM judged
