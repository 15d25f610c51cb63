WITH records AS {{order_records}},
parts AS (
    SELECT request_id, row_no, part.id AS place, part.key AS name, part.value AS value,
           part.type = 'OBJECT' AND regexp_full_match(part.key, '[0-9]+') AS is_fragment
    FROM records, json_each(record) AS part
), properties AS (
    SELECT request_id, row_no, place, name, value FROM parts WHERE NOT is_fragment
    UNION ALL
    SELECT request_id, row_no, place, piece.key, piece.value FROM parts,
           json_each(parts.value) AS piece WHERE is_fragment
), merged AS (
    SELECT request_id, row_no,
           last(value ORDER BY place) FILTER (name = 'Number') AS number_value,
           last(value ORDER BY place) FILTER (name = 'Quantity') AS quantity_value,
           last(value ORDER BY place) FILTER (name = 'Status') AS status_value,
           last(value ORDER BY place) FILTER (name = 'Tags') AS tags_value,
           last(value ORDER BY place) FILTER (name = 'Site') AS site_value
    FROM properties GROUP BY ALL
)
SELECT request_id, row_no, body_shape, number_value ->> '$' AS order_no, quantity_value ->> '$' AS quantity,
       status_value ->> '$' AS status, {{list_text: tags_value}} AS tags, site_value ->> '$' AS site_json
FROM records LEFT JOIN merged USING (request_id, row_no)
