WITH of_records AS (
    SELECT request_id, [
        CASE WHEN bool_or(json_type(record) IS DISTINCT FROM 'OBJECT') THEN 'not_object' END,
        CASE WHEN bool_or(json_type(record) = 'OBJECT'
            AND NOT list_has_all(json_keys(record), ['Number', 'Date', 'Amount']))
             THEN 'required' END,
        CASE WHEN bool_or(json_type(record, '$.Number') <> 'VARCHAR'
                          OR json_type(record, '$.Amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type' END
    ] AS codes
    FROM {{order_records}} GROUP BY request_id
), documents AS (
    SELECT request_id, 'request' AS direction,
           CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN ['content_type']
                WHEN NOT coalesce(json_valid(http_body), false) THEN ['not_json']
                ELSE coalesce(codes, ['no_records']) END AS codes
    FROM web_requests LEFT JOIN of_records USING (request_id) WHERE http_method IN ('POST', 'PUT')
    UNION ALL
    SELECT request_id, 'response',
           CASE WHEN NOT json_valid(response_body) THEN ['not_json']
                WHEN json_type(response) IS DISTINCT FROM 'OBJECT' THEN ['not_object']
                ELSE [CASE WHEN json_type(response, '$.status') IS NULL THEN 'required'
                           WHEN coalesce(response ->> '$.status', '') NOT IN ('ok', 'partial') THEN 'enum' END,
                      CASE WHEN json_type(response, '$.messages') <> 'ARRAY' THEN 'type' END] END
    FROM (SELECT *, {{valid_json: response_body}} AS response FROM web_requests WHERE response_body IS NOT NULL)
), listed AS (
    SELECT request_id, direction, [code FOR code IN codes IF code IS NOT NULL] AS errors FROM documents
)
SELECT request_id, direction, len(errors) = 0 AS is_valid, errors[1] AS first_error, errors FROM listed
