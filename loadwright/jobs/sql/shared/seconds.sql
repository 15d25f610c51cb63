-- An interval in whole seconds, truncated.
CAST(trunc(epoch($1)) AS BIGINT)
