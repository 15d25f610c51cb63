-- The newest non-null value among grouped staging rows.
first($1 ORDER BY modified_on DESC NULLS LAST, stage_id DESC) FILTER ($1 IS NOT NULL) AS $1
