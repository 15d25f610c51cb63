SELECT service_id, count(*) AS route_count, string_agg(route, ',' ORDER BY route) AS routes,
       string_agg(DISTINCT flow_alias, ',' ORDER BY flow_alias) AS flow_aliases,
       (SELECT count(*) FROM web_requests r WHERE r.service_id = e.service_id) AS request_count,
       (SELECT max(created_on) FROM web_requests r WHERE r.service_id = e.service_id) AS last_request
FROM endpoints e LEFT JOIN flows USING (flow_id)
WHERE service_id IS NOT NULL GROUP BY service_id
