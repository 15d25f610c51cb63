-- Order records with their converted values and the reason, if any, for which an import rejects them.
(
    WITH converted AS (
        SELECT r.*, number_text AS order_no, {{day: date_text}} AS order_date, {{money: amount_text}} AS amount,
               p.partner_id, {{list_text: json_extract(record, '$.Tags')}} AS tags,
               count(nullif(number_text, '')) OVER (PARTITION BY request_id, number_text) AS copies
        FROM {{order_records}} r
        LEFT JOIN (SELECT partner_no, min(partner_id) AS partner_id FROM partners GROUP BY 1 HAVING count(*) = 1) p
               ON p.partner_no = r.partner_text
    )
    SELECT *, max(copies) OVER (PARTITION BY request_id) > 1 AS has_duplicates,
           CASE WHEN {{is_number: amount_text}} AND TRY_CAST(amount_text AS DOUBLE) < 0 THEN 'negative_amount'
                WHEN coalesce(order_no, '') = '' THEN 'missing_number'
                WHEN date_text IS NOT NULL AND order_date IS NULL THEN 'bad_date'
                WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
                WHEN partner_text IS NOT NULL AND partner_id IS NULL THEN 'bad_partner' END AS fault
    FROM converted
)
