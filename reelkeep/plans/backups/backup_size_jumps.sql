-- uses: backups/manifest_entries.sql
SELECT run_id, stanza, db_backup_bytes, lag(run_id) OVER in_order AS previous_run_id,
    lag(db_backup_bytes) OVER in_order AS previous_bytes
FROM described_runs
WHERE kind = 'full' AND db_backup_bytes IS NOT NULL
WINDOW in_order AS (PARTITION BY stanza ORDER BY run_id)
QUALIFY abs(db_backup_bytes - previous_bytes)::HUGEINT * 100 > previous_bytes::HUGEINT * 25
