-- uses: catalog/loaded_catalog.sql
WITH events AS (
    SELECT DISTINCT nconst, lsn, committed_at,
        CASE WHEN op <> 'D' THEN struct_pack(primaryname, birthyear, deathyear) END AS state
    FROM (SELECT * FROM person_changes UNION ALL BY NAME SELECT *, 'I' AS op FROM name_basics)
),
effective AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY nconst ORDER BY lsn NULLS FIRST)
)
SELECT nconst, CAST(row_number() OVER (PARTITION BY nconst ORDER BY lsn NULLS FIRST) AS INT) AS version_no,
    state.*, committed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(committed_at) OVER (PARTITION BY nconst ORDER BY lsn NULLS FIRST) AS valid_to FROM effective)
WHERE state IS NOT NULL
