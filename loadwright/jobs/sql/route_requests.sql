WITH candidates AS (
    SELECT request_id, count(endpoint_id) AS routes, bool_or(enabled_flag = 0) AS is_inactive,
           min(endpoint_id) AS first_id,
           min(endpoint_id) FILTER ({{ascii_lower: ltrim(coalesce(route, ''), '/')}}
               = {{ascii_lower: ltrim(url_path, '/')}})
               AS matched_id
    FROM web_requests LEFT JOIN endpoints USING (service_id) GROUP BY request_id
), routed AS (
    SELECT *, CASE WHEN routes = 0 THEN 'unknown_service' WHEN is_inactive THEN 'inactive'
                   WHEN matched_id IS NOT NULL THEN 'matched' WHEN routes = 1 THEN 'only_route'
                   ELSE 'unroutable' END AS routing
    FROM candidates
)
SELECT request_id, routing, endpoint_id, flow_id
FROM routed
LEFT JOIN endpoints ON endpoint_id = CASE routing WHEN 'matched' THEN matched_id WHEN 'only_route' THEN first_id END
