WITH records AS (
    FROM {{order_records}}
    QUALIFY count(nullif(number_text, '')) OVER (PARTITION BY request_id)
            = count(DISTINCT nullif(number_text, '')) OVER (PARTITION BY request_id)
), cells AS (
    SELECT *, {{day: given}} AS milestone_date
    FROM (
        SELECT request_id, created_on, row_no, number_text AS order_no, code_id,
               json_exists(record, '$.' || short_code) AS is_sent,
               nullif(json_extract_string(record, '$.' || short_code), '') AS given
        FROM records, master_codes WHERE code_kind = 'milestone'
    )
), settings AS (
    FROM cells
    QUALIFY bool_or(is_sent) OVER (PARTITION BY request_id, code_id) AND order_no <> ''
        AND bool_and(given IS NULL OR milestone_date IS NOT NULL) OVER (PARTITION BY request_id, row_no)
)
SELECT order_no, code_id, milestone_date, request_id, row_no FROM settings
QUALIFY row_number() OVER (PARTITION BY order_no, code_id ORDER BY created_on DESC, request_id DESC) = 1
