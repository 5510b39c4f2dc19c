-- uses: catalog/loaded_catalog.sql
WITH deleted AS (
    SELECT nconst, max(lsn) AS deleted_lsn, arg_max(committed_at, lsn) AS deleted_at
    FROM person_changes
    GROUP BY nconst
    HAVING arg_max(op, lsn) = 'D'
),
links AS (
    SELECT nconst, 'name_professions' AS table_name FROM name_professions
    UNION ALL SELECT nconst, 'name_known_for' FROM name_known_for
    UNION ALL SELECT nconst, 'crew_directors' FROM crew_directors
    UNION ALL SELECT nconst, 'crew_writers' FROM crew_writers
    UNION ALL SELECT nconst, 'principals' FROM principals
)
SELECT nconst, table_name, count(*) AS dangling_rows, deleted_lsn, deleted_at
FROM links JOIN deleted USING (nconst)
GROUP BY ALL
