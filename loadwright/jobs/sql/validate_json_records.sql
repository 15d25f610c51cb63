WITH properties (property, types) AS (
    VALUES ('Number', ['VARCHAR']), ('Date', ['VARCHAR']), ('PartnerNo', ['VARCHAR', 'NULL']),
           ('Amount', ['BIGINT', 'UBIGINT', 'DOUBLE']), ('Quantity', ['BIGINT', 'UBIGINT']), ('Status', ['VARCHAR']),
           ('Tags', ['ARRAY', 'NULL']), ('Lines', ['ARRAY', 'NULL'])
), cells AS (
    SELECT request_id, row_no, property, types, json_type(record, '$.' || property) AS kind,
           json_extract_string(record, '$.' || property) AS content,
           json_extract(json_extract(record, '$.' || property), '$[*]') AS items
    FROM {{order_records}}, properties
), broken AS (
    SELECT request_id, row_no, property, unnest(
        CASE WHEN kind IS NULL THEN [CASE WHEN property IN ('Number', 'Date', 'Amount') THEN 'required' END]
             WHEN NOT list_contains(types, kind) THEN ['type']
             ELSE [
                 CASE WHEN property = 'Number' AND NOT regexp_full_match(content, 'PO-[0-9]+') THEN 'pattern' END,
                 CASE WHEN property = 'Date' AND {{day: content}} IS NULL THEN 'format' END,
                 CASE WHEN property = 'PartnerNo' AND length(content) > 12 THEN 'max_length' END,
                 CASE WHEN property = 'Amount' AND TRY_CAST(content AS DOUBLE) < 0 THEN 'minimum' END,
                 CASE WHEN property = 'Quantity' AND TRY_CAST(content AS DOUBLE) < 1 THEN 'minimum' END,
                 CASE WHEN property = 'Quantity' AND TRY_CAST(content AS DOUBLE) > 10000 THEN 'maximum' END,
                 CASE WHEN property = 'Status' AND content NOT IN ('open', 'confirmed', 'delivered', 'cancelled')
                      THEN 'enum' END,
                 CASE WHEN property = 'Tags' AND len(items) > 5 THEN 'max_items' END,
                 CASE WHEN property = 'Tags'
                       AND len([1 FOR item IN items IF json_type(item) = 'VARCHAR']) < len(items) THEN 'items' END,
                 CASE WHEN property = 'Lines'
                       AND len([1 FOR item IN items IF json_type(item, '$.Article') = 'VARCHAR']) < len(items)
                      THEN 'items' END
             ] END) AS rule
    FROM cells
)
SELECT * FROM broken WHERE rule IS NOT NULL
