WITH orders AS (
    SELECT *, json_extract(record, '$.Lines[*]') AS lines FROM {{order_records}} WHERE number_text <> ''
), lines AS (
    SELECT request_id, row_no, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no,
           number_text AS order_no, unnest(lines) AS line
    FROM orders
)
SELECT request_id, row_no, line_no, order_no, line ->> '$.Article' AS article,
       CASE WHEN regexp_full_match(line ->> '$.Quantity', '[0-9]{1,9}')
            THEN TRY_CAST(line ->> '$.Quantity' AS INTEGER) END AS quantity,
       {{money: (line ->> '$.Price')}} AS price
FROM lines WHERE json_type(line) = 'OBJECT'
