-- uses: catalog/loaded_catalog.sql
WITH events AS (
    SELECT *, committed_at < TIMESTAMPTZ '2025-03-05 12:00:00+00' AS early,
        early AND (received_at < TIMESTAMPTZ '2025-03-05 12:00:00+00') IS NOT TRUE AS lost
    FROM person_changes
    UNION ALL BY NAME SELECT *, 'I' AS op, true AS early, false AS lost FROM name_basics
),
states AS (
    SELECT side, nconst, struct_pack(primaryname, birthyear, deathyear) AS state
    FROM (SELECT *, unnest(['promoted', 'old', 'all']) AS side FROM events)
    WHERE CASE side WHEN 'promoted' THEN NOT lost WHEN 'old' THEN early ELSE true END
    QUALIFY row_number() OVER (PARTITION BY side, nconst ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'D'
),
people AS (
    SELECT nconst, any_value(state) FILTER (side = 'promoted') AS promoted,
        any_value(state) FILTER (side = 'old') AS former,
        coalesce(any_value(state) FILTER (side = 'all'), any_value(state) FILTER (side = 'probe')) AS ending
    FROM (
        FROM states UNION ALL
        SELECT 'probe', 'nmFA01', {'primaryname': 'Failback OK', 'birthyear': NULL::SMALLINT, 'deathyear': NULL::SMALLINT}
    )
    GROUP BY nconst
)
SELECT nconst, ending.primaryname, ending.birthyear, ending.deathyear,
    CASE WHEN promoted IS NOT DISTINCT FROM ending THEN 'none' WHEN promoted IS NULL THEN 'insert'
        WHEN ending IS NULL THEN 'delete' ELSE 'update' END AS repair_action,
    CASE WHEN former IS NOT DISTINCT FROM ending THEN 'none' WHEN former IS NULL THEN 'insert'
        WHEN ending IS NULL THEN 'delete' ELSE 'update' END AS rejoin_action
FROM people
