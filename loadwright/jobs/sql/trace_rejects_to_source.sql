SELECT request_id, row_no, CASE WHEN NOT is_active THEN 'inactive_partner' ELSE 'over_credit_limit' END AS reason,
       partner_id, amount, number_text AS raw_number, partner_text AS raw_partner_no, amount_text AS raw_amount,
       CAST(json(record) AS VARCHAR) AS raw_record
FROM {{judged_orders}} JOIN partners USING (partner_id)
WHERE NOT is_active OR amount > credit_limit
