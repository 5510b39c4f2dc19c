-- uses: catalog/loaded_catalog.sql
WITH survivors AS (
    SELECT nconst, min(nconst) OVER (
        PARTITION BY birthyear, deathyear, regexp_replace(
            translate(primaryname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        )
    ) AS surviving_nconst
    FROM name_basics
    WHERE birthyear IS NOT NULL AND primaryname <> '\N'
),
person_rows (table_name, key_id, key_ordering, key_item, nconst, rest_of_key) AS (
    SELECT 'name_basics', nconst, 0, '', nconst, '' FROM name_basics
    UNION ALL SELECT 'name_professions', nconst, 0, profession, nconst, profession FROM name_professions
    UNION ALL SELECT 'name_known_for', nconst, 0, tconst, nconst, tconst FROM name_known_for
    UNION ALL SELECT 'crew_directors', tconst, 0, nconst, nconst, tconst FROM crew_directors
    UNION ALL SELECT 'crew_writers', tconst, 0, nconst, nconst, tconst FROM crew_writers
    UNION ALL SELECT 'principals', tconst, ordering, '', nconst, tconst FROM principals
)
SELECT table_name, key_id, key_ordering, key_item, nconst AS retired_nconst, surviving_nconst,
    CASE WHEN nconst = min(nconst) OVER (PARTITION BY table_name, surviving_nconst, rest_of_key, key_ordering)
        THEN 'moved' ELSE 'dropped' END AS effect
FROM person_rows JOIN survivors USING (nconst)
QUALIFY nconst <> surviving_nconst
