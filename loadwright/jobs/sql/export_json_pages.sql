WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_no) - 1 AS position,
           format('{{"Number":{},"Date":{},"Amount":{},"Status":{}}}', to_json(order_no),
                  coalesce(to_json(order_date), 'null'), coalesce(CAST(amount AS VARCHAR), 'null'),
                  coalesce(to_json(status), 'null')) AS record
    FROM purchase_orders
)
SELECT min(position) AS page_offset, 500 AS page_limit, CAST(count(*) AS INTEGER) AS row_count,
       list(order_no ORDER BY position) AS order_nos,
       '{"result":{"rows":[' || string_agg(record, ',' ORDER BY position) || ']},"page_limit":500,"page_offset":'
           || page_offset || '}' AS document
FROM numbered GROUP BY position // 500
