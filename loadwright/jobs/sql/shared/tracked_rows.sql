-- Every order with its latest lines and milestones.
(
    WITH records AS (
        SELECT *, bool_or(json_exists(record, '$.Lines')) OVER (PARTITION BY request_id) AS sends_lines
        FROM {{order_records}}
        QUALIFY count(nullif(number_text, '')) OVER (PARTITION BY request_id)
                = count(DISTINCT nullif(number_text, '')) OVER (PARTITION BY request_id)
    ), cells AS (
        SELECT *, {{day: given}} AS milestone_date
        FROM (
            SELECT request_id, row_no, code_id, nullif(json_extract_string(record, '$.' || short_code), '') AS given,
                   bool_or(json_exists(record, '$.' || short_code)) OVER (PARTITION BY request_id, code_id) AS is_sent
            FROM records, master_codes WHERE code_kind = 'milestone'
        )
    ), accepted AS (
        SELECT *, number_text AS order_no, (created_on, request_id) AS version
        FROM records
        LEFT JOIN (SELECT partner_no, min(partner_id) AS partner_id FROM partners GROUP BY ALL HAVING count(*) = 1)
            ON partner_no = partner_text
        ANTI JOIN (FROM cells WHERE given IS NOT NULL AND milestone_date IS NULL) USING (request_id, row_no)
        WHERE number_text <> '' AND (partner_text IS NULL OR partner_id IS NOT NULL)
    ), line_sets AS (
        SELECT order_no, request_id, json_extract(record, '$.Lines[*]') AS lines FROM accepted WHERE sends_lines
        QUALIFY version = max(version) OVER (PARTITION BY order_no)
    )
    SELECT order_no, 'order' AS row_kind, 0 AS item_no, request_id, partner_id, NULL AS article, NULL AS milestone_date
    FROM accepted QUALIFY version = max(version) OVER (PARTITION BY order_no)
    UNION ALL
    SELECT order_no, 'line', place - 1, request_id, NULL, line ->> '$.Article', NULL
    FROM (SELECT *, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM line_sets)
    WHERE json_type(line) = 'OBJECT'
    UNION ALL
    SELECT order_no, 'milestone', code_id, request_id, NULL, NULL, milestone_date
    FROM accepted JOIN cells USING (request_id, row_no) WHERE is_sent
    QUALIFY version = max(version) OVER (PARTITION BY order_no, code_id) AND milestone_date IS NOT NULL
)
