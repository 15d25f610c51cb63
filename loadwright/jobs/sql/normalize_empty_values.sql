SELECT stage_id,
       if(author IN ('', 'NULL'), NULL, author) AS author_as_null, coalesce(author_as_null, '') AS author_as_string,
       nullif(author, 'NULL') AS author_as_is,
       if(remark IN ('', 'NULL'), NULL, remark) AS remark_as_null, coalesce(remark_as_null, '') AS remark_as_string,
       nullif(remark, 'NULL') AS remark_as_is
FROM staged_orders
