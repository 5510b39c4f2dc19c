SELECT DISTINCT lsn, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_day, committed_at, op, nconst,
    primaryname, birthyear, deathyear
FROM person_changes
