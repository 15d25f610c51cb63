-- Text as JSON, or null if it is not valid.
TRY_CAST(CASE WHEN json_valid($1) THEN $1 END AS JSON)
