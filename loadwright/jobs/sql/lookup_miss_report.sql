WITH incoming AS (
    SELECT 'partner' AS lookup_name, partner_no AS lookup_value, flow_run_id, loaded_on,
           (SELECT count(*) FROM partners p WHERE p.partner_no = s.partner_no) AS master_rows
    FROM staged_orders s
    UNION ALL
    SELECT 'country', country, flow_run_id, loaded_on,
           (SELECT count(*) FROM master_codes WHERE code_kind = 'country' AND code_name = s.country)
    FROM staged_orders s
)
SELECT lookup_name, lookup_value, master_rows, count(*) AS row_count, count(DISTINCT flow_run_id) AS run_count,
       min(loaded_on) AS first_seen
FROM incoming WHERE lookup_value IS NOT NULL AND master_rows <> 1 GROUP BY ALL
