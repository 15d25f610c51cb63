-- Number text with two decimals, or null.
CASE WHEN {{is_number: $1}} THEN TRY_CAST($1 AS DECIMAL(18, 2)) END
