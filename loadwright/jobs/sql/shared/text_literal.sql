-- Text as an SQL literal, blanks as NULL.
CASE WHEN coalesce($1, '') IN ('', 'NULL') THEN 'NULL' ELSE '''' || replace($1, '''', '''''') || '''' END
