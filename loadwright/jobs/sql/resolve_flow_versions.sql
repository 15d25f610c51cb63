WITH parsed AS (
    SELECT *, count(*) OVER (PARTITION BY flow_alias) AS versions,
           regexp_full_match(flow_version, '(?s)[0-9]{1,9}(\.[0-9]{1,9}){0,2}(-.*)?') AS is_version,
           ([TRY_CAST(part AS INTEGER) FOR part IN string_split(split_part(flow_version, '-', 1), '.')] || [0, 0])[:3]
               AS numbers,
           CASE WHEN contains(flow_version, '-') THEN substr(flow_version, instr(flow_version, '-')) END AS suffix
    FROM flows
), chosen AS (
    SELECT flow_alias, 'newest' AS selector,
           last(flow_id ORDER BY numbers, suffix NULLS LAST, flow_id) FILTER (versions = 1 OR is_version) AS flow_id
    FROM parsed GROUP BY flow_alias
    UNION ALL
    SELECT flow_alias, 'pinned', max(flow_id) FILTER (versions = 1 OR flow_version = '1.0.0')
    FROM parsed GROUP BY flow_alias
)
SELECT c.flow_alias, selector, flow_id, flow_name || if(flow_version <> '', ' [' || flow_version || ']', '') AS label,
       f.flow_alias || if(flow_version <> '', ':' || flow_version, '') AS versioned_alias,
       lower(regexp_replace(flow_name, '\W', '', 'g')) AS slug
FROM chosen c LEFT JOIN flows f USING (flow_id)
