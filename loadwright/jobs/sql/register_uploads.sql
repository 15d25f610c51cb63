SELECT upload_id, coalesce(nullif(subfolder, '') || '/', '') || upload_id || '/' || file_name AS storage_path,
       CASE WHEN {{ascii_lower: file_name}} LIKE '%.xlsx'
            THEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
            WHEN {{ascii_lower: file_name}} LIKE '%.csv' THEN 'text/csv'
            ELSE 'application/octet-stream' END AS mime_type,
       octet_length(file_content) AS size_bytes, md5(file_content) AS md5, flow_run_id
FROM file_uploads LEFT JOIN endpoints USING (endpoint_id)
WHERE file_content IS NOT NULL
