-- uses: catalog/loaded_catalog.sql
WITH RECURSIVE walks AS (
    SELECT tconst, parenttconst AS reached, [tconst] AS visited FROM episodes
    UNION ALL
    SELECT w.tconst, e.parenttconst, list_append(visited, reached)
    FROM walks AS w JOIN episodes AS e ON e.tconst = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT tconst, reached AS root_tconst, CAST(len(visited) AS INT) AS depth, reached IS NULL AS reaches_loop
FROM episodes LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT tconst FROM episodes)) USING (tconst)
