WITH objects AS {{flow_objects}}
SELECT step_id, s.flow_id, step_name, source.object_level AS source_level, target.object_level AS target_level,
       from_name || ' [' || from_object || ']' AS source_label, to_name || ' [' || to_object || ']' AS target_label
FROM flow_steps s
JOIN objects source ON source.flow_id = s.flow_id AND source.object_alias = from_object
JOIN objects target ON target.flow_id = s.flow_id AND target.object_alias = to_object
