WITH priced AS (
    SELECT stage_id,
           translate(trim(order_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS order_no,
           coalesce(delivery_date, order_date + 30) AS due_date, {{seconds: loaded_on - modified_on}} AS delay_seconds,
           replace(remark[:60], ',', ';') AS short_remark,
           CAST(round(CAST(amount AS DECIMAL(28, 2)) * 1.19, 2) AS DECIMAL(28, 2)) AS gross
    FROM staged_orders
)
SELECT *, strftime(due_date, '%d.%m.%Y') AS due_text, if(gross >= 1000, 'large', 'small') AS size_class,
       'hub/' || order_no AS label,
       (SELECT code_name FROM master_codes WHERE code_kind = 'region' ORDER BY code_id LIMIT 1) AS home_region,
       sha256('["' || stage_id || '"]')[:32] AS row_uid
FROM priced
