WITH stitched AS (
    SELECT order_no, {{newest_known: partner_no}}, {{newest_known: delivery_date}}, {{newest_known: amount}},
           {{newest_known: currency}}, {{newest_known: remark}}
    FROM staged_orders WHERE order_no <> '' GROUP BY order_no
), names AS (
    FROM partners QUALIFY partner_id = min(partner_id) OVER (PARTITION BY partner_no)
)
SELECT order_no, coalesce(partner_name, partner_no) AS partner, delivery_date, amount, currency, remark
FROM stitched LEFT JOIN names USING (partner_no)
