-- uses: catalog/loaded_catalog.sql
WITH directing AS (SELECT tconst, nconst FROM principals WHERE category = 'director'),
writing AS (SELECT tconst, nconst FROM principals WHERE category = 'writer')
SELECT 'director_not_credited' AS issue, * FROM (FROM crew_directors EXCEPT FROM directing)
UNION ALL SELECT 'director_not_in_crew', * FROM (FROM directing EXCEPT FROM crew_directors)
UNION ALL SELECT 'writer_not_credited', * FROM (FROM crew_writers EXCEPT FROM writing)
UNION ALL SELECT 'writer_not_in_crew', * FROM (FROM writing EXCEPT FROM crew_writers)
UNION ALL SELECT 'known_for_without_work', * FROM (
    SELECT tconst, nconst FROM name_known_for
    EXCEPT SELECT tconst, nconst FROM principals EXCEPT FROM crew_directors EXCEPT FROM crew_writers
)
