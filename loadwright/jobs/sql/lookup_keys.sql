WITH countries AS (
    SELECT code_name AS country, list(code_id) AS country_ids FROM master_codes WHERE code_kind = 'country' GROUP BY 1
), located AS (
    SELECT *, CASE WHEN len(country_ids) = 1 THEN country_ids[1] END AS country_id
    FROM staged_orders LEFT JOIN countries USING (country)
), candidates AS (
    SELECT partner_no, country_id, list(partner_id) AS partner_ids FROM partners GROUP BY ALL
)
SELECT stage_id, country, country_id, CASE WHEN len(partner_ids) = 1 THEN partner_ids[1] END AS partner_id,
       CASE WHEN len(country_ids) > 1 THEN 'ambiguous_country'
            WHEN partner_no IS NULL OR country_id IS NULL OR len(partner_ids) = 1 THEN 'ok'
            WHEN partner_ids IS NULL THEN 'unknown_partner' ELSE 'ambiguous_partner' END AS outcome
FROM located LEFT JOIN candidates USING (partner_no, country_id)
