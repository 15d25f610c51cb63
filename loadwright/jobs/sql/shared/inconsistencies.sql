-- One row per record, path and composed rule that it breaks.
(
    WITH records AS (
        SELECT request_id, row_no, record, coalesce(json_type(record) = 'OBJECT', false) AS is_object,
               json_extract(record, '$.Lines[*]') AS lines
        FROM {{order_records}}
    ), lines AS (
        SELECT *, coalesce(json_type(line) = 'OBJECT', false) AS is_object,
               json_type(line, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_counted
        FROM (SELECT request_id, row_no, '/Lines/' || (generate_subscripts(lines, 1) - 1) AS path, unnest(lines) AS line
              FROM records WHERE is_object)
    ), found AS (
        SELECT request_id, row_no, '' AS path, unnest(if(NOT is_object, ['type'], [
            if(json_type(record, '$.PartnerNo') = 'VARCHAR' OR json_type(record, '$.Site') = 'OBJECT', NULL, 'anyOf'),
            if(json_exists(record, '$.Quantity') = json_exists(record, '$.Lines'), 'oneOf', NULL),
            if((record ->> '$.Status') = 'cancelled' AND json_exists(record, '$.Shipped'), 'not', NULL)])) AS rule
        FROM records
        UNION ALL
        SELECT request_id, row_no, path, 'type' FROM lines WHERE NOT is_object
        UNION ALL
        SELECT request_id, row_no, path || '/Article', if(json_exists(line, '$.Article'), 'type', 'required')
        FROM lines WHERE is_object AND json_type(line, '$.Article') IS DISTINCT FROM 'VARCHAR'
        UNION ALL
        SELECT request_id, row_no, path || '/Quantity', if(is_counted, 'maximum', 'type')
        FROM lines WHERE NOT is_counted OR TRY_CAST(line ->> '$.Quantity' AS DOUBLE) > 10
    )
    FROM found WHERE rule IS NOT NULL
)
