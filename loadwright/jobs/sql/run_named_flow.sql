WITH work AS (FROM staged_orders WHERE order_no <> ''),
facts AS (
    SELECT count(*) AS copied, count(DISTINCT order_no) AS upserted,
           coalesce(bool_or(amount < 0), false) AS has_negative,
           coalesce(bool_or({{unknown_partner: partner_no}}), false) AS has_unknown,
           (SELECT count(*) FROM (SELECT order_no FROM work UNION SELECT order_no FROM purchase_orders)) AS exported
    FROM work
)
SELECT 1 AS flow_run_pos, 'extract' AS step_name, 'success' AS state, copied AS result_count FROM facts
UNION ALL SELECT 2, 'legacy', 'disabled', 0
UNION ALL SELECT 3, 'quality', if(has_negative, 'error', 'success'), 0 FROM facts
UNION ALL SELECT 4, 'check_amounts', if(has_negative, 'error', 'success'), 0 FROM facts
UNION ALL SELECT 5, 'read_all', 'success', copied FROM facts WHERE NOT has_negative
UNION ALL SELECT 6, 'load', 'success', upserted FROM facts
UNION ALL SELECT 7, 'check_partners', if(has_unknown, 'error', 'success'), 0 FROM facts
UNION ALL SELECT 8, 'publish', 'success', exported FROM facts WHERE NOT has_unknown
