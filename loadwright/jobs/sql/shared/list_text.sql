-- The elements of a JSON array joined by commas, or the text of any other value.
CASE WHEN json_type($1) = 'ARRAY'
     THEN coalesce(array_to_string([coalesce(item, '') FOR item IN json_extract_string($1, '$[*]')], ','), '')
     ELSE json_extract_string($1, '$') END
