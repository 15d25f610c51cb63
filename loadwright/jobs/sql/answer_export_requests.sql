WITH queries AS (
    SELECT request_id, if(contains(url, '?'), string_split(substr(url, instr(url, '?') + 1), '&'), []) AS pairs
    FROM web_requests WHERE http_method = 'GET'
), requests AS (
    SELECT request_id, {{url_parameter: partner}} AS partner, {{url_parameter: status}} AS wanted,
           coalesce({{url_parameter: limit}}, '0') AS take, coalesce({{url_parameter: offset}}, '0') AS skip,
           partner IS NOT NULL AND regexp_full_match(take || '&' || skip, '[0-9]{1,9}&[0-9]{1,9}') AS is_valid,
           nullif(TRY_CAST(take AS INTEGER), 0) AS page_limit, nullif(TRY_CAST(skip AS INTEGER), 0) AS page_offset
    FROM queries
), selected AS (
    SELECT request_id, order_no, amount,
           row_number() OVER (PARTITION BY request_id ORDER BY order_no) - coalesce(page_offset, 0) AS place
    FROM requests JOIN partners ON partner_no = partner JOIN purchase_orders USING (partner_id)
    WHERE wanted IS NULL OR status = wanted
    QUALIFY place BETWEEN 1 AND coalesce(page_limit, place)
), pages AS (
    SELECT request_id, list(order_no ORDER BY order_no) AS order_nos,
           string_agg('{"Number":' || to_json(order_no) || ',"Amount":' || coalesce(CAST(amount AS VARCHAR), 'null')
               || '}',
                      ',' ORDER BY order_no) AS records
    FROM selected GROUP BY request_id
)
SELECT request_id, 200 AS response_code, page_limit, page_offset, coalesce(order_nos, []) AS order_nos,
       concat('{"result":{"rows":[', records, ']},"page_limit":', coalesce(CAST(page_limit AS VARCHAR), 'null'),
              ',"page_offset":', coalesce(CAST(page_offset AS VARCHAR), 'null'), '}') AS document
FROM requests LEFT JOIN pages USING (request_id) WHERE is_valid
UNION ALL
SELECT request_id, 400, NULL, NULL, NULL, NULL FROM requests WHERE NOT is_valid
