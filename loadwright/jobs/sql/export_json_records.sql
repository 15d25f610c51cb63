SELECT partner_id AS id, partner_name AS name, country.code_name AS country, region.code_name AS region,
       (SELECT count(*) FROM purchase_orders o WHERE o.partner_id = p.partner_id) AS order_count,
       (SELECT CAST(sum(amount) AS DECIMAL(28, 2)) FROM purchase_orders o WHERE o.partner_id
           = p.partner_id) AS order_total,
       concat(partner_no, ' ', partner_name) AS label,
       CASE WHEN credit_limit >= 500000 THEN 'high' WHEN credit_limit < 500000 THEN 'normal' ELSE 'unknown' END
           AS credit_class,
       is_active AS active, categories
FROM partners p
LEFT JOIN master_codes country ON country.code_id = p.country_id
LEFT JOIN master_codes region ON region.code_id = country.parent_id
