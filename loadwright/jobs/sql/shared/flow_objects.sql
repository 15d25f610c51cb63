-- The objects of each flow's E, T and L steps, with their degrees and level.
(
    WITH steps AS (SELECT * FROM flow_steps WHERE step_type IN ('E', 'T', 'L')),
    objects AS (SELECT flow_id, from_object AS object_alias FROM steps UNION SELECT flow_id, to_object FROM steps)
    SELECT flow_id, object_alias,
           count(*) FILTER (to_object = object_alias) AS in_degree,
           count(*) FILTER (from_object = object_alias) AS out_degree,
           CASE WHEN bool_or(step_type = 'E' AND from_object = object_alias) THEN 1
                WHEN bool_or(step_type = 'L' AND to_object = object_alias) THEN 3
                WHEN bool_or(step_type = 'T' AND from_object = object_alias) AND in_degree = 0 THEN 3
                ELSE 2 END AS object_level
    FROM objects JOIN steps USING (flow_id)
    WHERE object_alias IS NOT NULL
    GROUP BY flow_id, object_alias
)
