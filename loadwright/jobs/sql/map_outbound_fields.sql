WITH orders AS (
    SELECT *, CAST(amount::DECIMAL(38, 2) * 100 AS BIGINT) AS cents,
           {{valid_json: custom_fields}} ->> '$.pickup' AS pickup
    FROM staged_orders
)
SELECT stage_id,
       if(cents < 0, '-', '') || format('{:,}.{:02d}', abs(cents) // 100, abs(cents) % 100)
           || if(currency <> '', ' ' || currency, '') AS amount_text,
       CAST(sign(cents) * sign(quantity) * ((2 * abs(cents) + abs(quantity)) // nullif(2 * abs(quantity), 0)) * 0.01
            AS DECIMAL(18, 2)) AS unit_price,
       amount IS NOT NULL AS is_priced, CAST(DATE '2024-07-01' - order_date AS INTEGER) AS age_days,
       year(order_date) || '-Q' || quarter(order_date) AS period,
       array_to_string(string_split(tags, ',')[:2], ';') AS main_tags, {{day: pickup}} AS pickup_date,
       CAST(json_object('order_no', order_no, 'external_ref', external_ref) AS VARCHAR) AS key_json,
       to_base64(encode(order_no)) AS key_token, md5(remark) AS remark_md5
FROM orders
