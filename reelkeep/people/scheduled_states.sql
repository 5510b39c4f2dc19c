-- The people as of each snapshot of the six-day cycle, and each snapshot's changes to its parent.
slots AS (
    SELECT *, TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_hours(16 * seq) AS taken_at
    FROM (VALUES (1, 'full', NULL), (2, 'incr', 1), (3, 'incr', 2), (4, 'diff', 1), (5, 'incr', 4),
        (6, 'incr', 5), (7, 'diff', 1), (8, 'diff', 1), (9, 'full', NULL)) AS cycle(seq, snapshot_type, parent_seq)
),
states AS (
    SELECT seq, nconst, primaryname, birthyear, deathyear
    FROM slots
    JOIN (SELECT * FROM person_changes UNION ALL BY NAME SELECT *, 'I' AS op FROM name_basics)
        ON committed_at IS NULL OR committed_at < taken_at
    QUALIFY row_number() OVER (PARTITION BY seq, nconst ORDER BY lsn DESC NULLS LAST) = 1 AND op <> 'D'
),
deltas AS (
    SELECT seq, nconst, CASE WHEN old.nconst IS NULL THEN 'I' WHEN new.nconst IS NULL THEN 'D' ELSE 'U' END AS op,
        new.primaryname, new.birthyear, new.deathyear
    FROM (SELECT slots.seq, states.* EXCLUDE (seq) FROM slots JOIN states ON states.seq = parent_seq) AS old
    FULL JOIN states AS new USING (seq, nconst)
    WHERE (old.nconst, old.primaryname, old.birthyear, old.deathyear)
        IS DISTINCT FROM (new.nconst, new.primaryname, new.birthyear, new.deathyear)
)
