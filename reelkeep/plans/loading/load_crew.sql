-- uses: catalog/loaded_catalog.sql
SELECT 'director' AS crew_role, tconst, nconst FROM crew_directors
UNION ALL SELECT 'writer', tconst, nconst FROM crew_writers
