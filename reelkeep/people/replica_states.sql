-- The changes committed before the check time, and the people on the primary and on the standby.
early_changes AS (
    SELECT *, (received_at < TIMESTAMPTZ '2025-03-05 12:00:00+00') IS TRUE AS arrived
    FROM person_changes
    WHERE committed_at < TIMESTAMPTZ '2025-03-05 12:00:00+00'
),
replica_events AS (
    SELECT * FROM early_changes UNION ALL BY NAME SELECT *, 'I' AS op, true AS arrived FROM name_basics
),
on_primary AS (
    SELECT nconst, struct_pack(primaryname, birthyear, deathyear) AS source FROM replica_events
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'D'
),
on_standby AS (
    SELECT nconst, struct_pack(primaryname, birthyear, deathyear) AS copy FROM replica_events WHERE arrived
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'D'
)
