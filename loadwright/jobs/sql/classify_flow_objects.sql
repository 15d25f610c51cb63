SELECT flow_id, object_alias, in_degree, out_degree, 'ETL'[object_level] AS object_type, object_level
FROM {{flow_objects}}
