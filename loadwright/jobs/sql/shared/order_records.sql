-- One row per record of a JSON message.
(
    WITH documents AS (
        SELECT request_id, created_on, flow_run_id, service_id, {{valid_json: http_body}} AS document
        FROM web_requests WHERE content_type = 'application/json'
    ), contents AS (
        SELECT *, coalesce(json_type(document, '$.Orders') IN ('ARRAY', 'OBJECT'), false) AS is_named,
               CASE WHEN is_named THEN json_extract(document, '$.Orders') ELSE document END AS content
        FROM documents
    ), lists AS (
        SELECT *, CASE json_type(content) WHEN 'ARRAY' THEN json_extract(content, '$[*]')
                                          WHEN 'OBJECT' THEN [content] END AS records
        FROM contents
    ), records AS (
        SELECT request_id, created_on, flow_run_id, service_id,
               CASE WHEN is_named THEN 'named_' ELSE '' END || lower(json_type(content)) AS body_shape,
               CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS row_no, unnest(records) AS record
        FROM lists
    )
    SELECT *, record ->> '$.Number' AS number_text, record ->> '$.Date' AS date_text,
           record ->> '$.Amount' AS amount_text, record ->> '$.PartnerNo' AS partner_text
    FROM records
)
