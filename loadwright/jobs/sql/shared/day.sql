-- The day that text spells as dd.MM.yyyy, or null.
CASE WHEN regexp_full_match($1, '\d\d\.\d\d\.\d\d\d\d') THEN CAST(try_strptime($1, '%d.%m.%Y') AS DATE) END
