WITH RECURSIVE edges AS (
    SELECT DISTINCT from_object, to_object FROM flow_steps WHERE from_object IS NOT NULL AND to_object IS NOT NULL
), paths (origin, reached, distance) USING KEY (origin, reached) AS (
    SELECT object, object, 0 FROM (SELECT from_object AS object FROM edges UNION SELECT to_object FROM edges)
    UNION ALL
    SELECT DISTINCT origin, to_object, distance + 1
    FROM paths p JOIN edges ON from_object = p.reached
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.origin = p.origin AND known.reached = to_object)
)
SELECT origin AS object_alias, count(*) FILTER (distance = 1) AS direct_count, count(*) - 1 AS downstream_count,
       max(distance) AS max_distance
FROM paths GROUP BY origin
