-- uses: catalog/loaded_catalog.sql
WITH used AS (
    SELECT parenttconst, seasonnumber, episodenumber, count(*) AS holders,
        lag(episodenumber, 1, 0) OVER (PARTITION BY parenttconst, seasonnumber ORDER BY episodenumber) AS previous
    FROM episodes
    WHERE seasonnumber IS NOT NULL AND episodenumber >= 1
    GROUP BY parenttconst, seasonnumber, episodenumber
)
SELECT parenttconst, seasonnumber, previous + 1 AS first_number, episodenumber - 1 AS last_number, 'gap' AS issue,
    0::BIGINT AS episode_count
FROM used WHERE episodenumber > previous + 1
UNION ALL SELECT parenttconst, seasonnumber, episodenumber, episodenumber, 'reused', holders FROM used WHERE holders > 1
