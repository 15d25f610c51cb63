WITH objects AS (
    SELECT *, min(object_level) OVER (PARTITION BY flow_id) AS lowest,
           max(object_level) OVER (PARTITION BY flow_id) AS highest
    FROM {{flow_objects}}
)
SELECT step_id, endpoint_id, flow_id,
       CASE endpoint_kind WHEN 'OUT' THEN 'response' WHEN 'IN' THEN 'request' ELSE 'upload' END AS edge_kind,
       if(endpoint_kind = 'OUT', highest, lowest - 1) AS source_level, source_level + 1 AS target_level, object_alias,
       if(endpoint_kind = 'UPLOAD', 'File upload [' || endpoint_name || ']',
          'Web service: /' || local_url || ' /' || if(service_version <> '', service_version || ' /', '') || route)
           AS endpoint_label
FROM flow_steps JOIN endpoints USING (flow_id) JOIN objects USING (flow_id)
WHERE CASE endpoint_kind
      WHEN 'OUT' THEN object_alias = to_object AND object_level = highest
      WHEN 'IN' THEN object_alias = from_object AND object_level = lowest AND from_object <> 'sys.file_upload'
      WHEN 'UPLOAD' THEN object_alias = from_object AND object_level = lowest AND from_object = 'sys.file_upload' END
