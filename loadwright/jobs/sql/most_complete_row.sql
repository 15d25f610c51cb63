WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY partner_no ORDER BY modified_on DESC NULLS LAST, stage_id DESC) AS age,
           CAST(list_count([order_no, external_ref, delivery_date::VARCHAR, amount::VARCHAR, currency, author, remark,
                            custom_fields]) AS INTEGER) AS filled_count
    FROM staged_orders WHERE partner_no IS NOT NULL QUALIFY age <= 40
)
SELECT partner_no, stage_id, order_no, amount, filled_count
FROM newest WHERE filled_count > 0
QUALIFY row_number() OVER (PARTITION BY partner_no ORDER BY filled_count DESC, age) = 1
