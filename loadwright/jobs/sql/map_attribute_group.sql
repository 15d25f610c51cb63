WITH texts AS (
    SELECT stage_id, json_type(fields) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
           nullif(fields ->> '$.weight', '') AS weight_text, nullif(fields ->> '$.pallets', '') AS pallets_text,
           nullif(fields ->> '$.fragile', '') AS fragile_text, nullif(fields ->> '$.pickup', '') AS pickup_text,
           nullif(fields ->> '$.seal', '') AS seal_text
    FROM (SELECT stage_id, {{valid_json: custom_fields}} AS fields FROM staged_orders WHERE custom_fields IS NOT NULL)
), typed AS (
    SELECT *, CASE WHEN {{is_number: weight_text}} THEN TRY_CAST(weight_text AS DOUBLE) END AS weight,
           CASE WHEN regexp_full_match(pallets_text, '[0-9]{1,9}') THEN TRY_CAST(pallets_text AS BIGINT) END AS pallets,
           CASE WHEN fragile_text IN ('true', '1') THEN true WHEN fragile_text IN ('false', '0') THEN false END
               AS fragile,
           {{day: pickup_text}} AS pickup,
           CASE WHEN length(seal_text) % 4 = 0 AND regexp_full_match(seal_text, '[A-Za-z0-9+/]+={0,2}')
                THEN lower(hex(from_base64(seal_text))) END AS seal_hex
    FROM texts
)
SELECT stage_id, weight, pallets, fragile, pickup, seal_hex,
       CASE WHEN NOT is_object THEN ['custom_fields']
            ELSE if(weight IS NULL AND weight_text IS NOT NULL, ['weight'], []) || if(pallets IS NULL, ['pallets'], [])
                 || if(fragile IS NULL AND fragile_text IS NOT NULL, ['fragile'], [])
                 || if(pickup IS NULL AND pickup_text IS NOT NULL, ['pickup'], [])
                 || if(seal_hex IS NULL AND seal_text IS NOT NULL, ['seal'], []) END AS faults
FROM typed
