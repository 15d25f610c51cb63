WITH queries AS (
    SELECT request_id, string_split(regexp_extract(url, '(?s)\?(.*)', 1), '&') AS pairs
    FROM web_requests WHERE http_method = 'GET'
)
FROM {{inconsistencies}}
UNION ALL SELECT request_id, NULL, 'partner', 'required' FROM queries WHERE {{url_parameter: partner}} IS NULL
UNION ALL SELECT request_id, NULL, 'limit', 'type' FROM queries WHERE regexp_matches({{url_parameter: limit}}, '\D')
UNION ALL SELECT request_id, NULL, 'offset', 'type' FROM queries WHERE regexp_matches({{url_parameter: offset}}, '\D')
