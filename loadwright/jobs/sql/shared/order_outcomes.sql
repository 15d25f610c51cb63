-- What an upserting import makes of each order record.
(
    WITH rejections AS (
        SELECT *, CASE WHEN has_duplicates THEN 'duplicate_in_request' ELSE fault END AS rejection
        FROM {{judged_orders}}
    )
    SELECT request_id, row_no, order_no,
           CASE WHEN order_no IN (SELECT order_no FROM purchase_orders)
                  OR row_number() OVER (PARTITION BY order_no ORDER BY created_on, request_id) > 1
                THEN 'updated' ELSE 'created' END AS outcome,
           order_date, partner_id, amount, tags
    FROM rejections WHERE rejection IS NULL
    UNION ALL
    SELECT request_id, row_no, order_no, rejection, NULL, NULL, NULL, NULL FROM rejections WHERE rejection IS NOT NULL
)
