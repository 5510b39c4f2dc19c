-- uses: catalog/loaded_catalog.sql
SELECT nconst, primaryname, birthyear, deathyear, lsn AS last_lsn
FROM (
    SELECT * FROM person_changes WHERE committed_at < TIMESTAMPTZ '2025-03-04 12:30:00+00'
    UNION ALL BY NAME SELECT *, 'I' AS op FROM name_basics
)
QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'D'
