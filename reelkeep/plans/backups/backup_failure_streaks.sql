-- uses: backups/manifest_entries.sql
SELECT stanza, recovered_by, min(run_id) AS first_run_id, count(*) AS failed_runs,
    min(started_at) AS first_failed_at, max(started_at) AS last_failed_at
FROM (
    SELECT *, (SELECT min(run_id) FROM good_runs WHERE stanza = failed.stanza AND run_id > failed.run_id) AS recovered_by
    FROM backup_runs AS failed
    WHERE stanza IS NOT NULL AND run_id NOT IN (SELECT run_id FROM good_runs)
)
GROUP BY stanza, recovered_by
