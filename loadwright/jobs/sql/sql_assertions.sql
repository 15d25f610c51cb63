WITH hits AS (
    SELECT flow_run_id, 'missing_author' AS check_name, order_no AS subject, count(*) AS row_count,
           concat('No author for order ', order_no) AS message, 'warning' AS severity
    FROM staged_orders WHERE author IS NULL GROUP BY flow_run_id, order_no
    UNION ALL
    SELECT flow_run_id, 'repeated_order', order_no, count(*),
           concat('Order ', order_no, ' occurs ', count(*), ' times'),
           'critical'
    FROM staged_orders GROUP BY flow_run_id, order_no HAVING count(order_no) > 1
    UNION ALL
    SELECT flow_run_id, 'unknown_partner', partner_no, count(*),
           concat('Partner ', partner_no, ' unknown in ', count(*), ' rows'), 'critical'
    FROM staged_orders WHERE {{unknown_partner: partner_no}} GROUP BY flow_run_id, partner_no
)
SELECT *, bool_or(severity = 'critical') OVER (PARTITION BY flow_run_id) AS run_stopped FROM hits
