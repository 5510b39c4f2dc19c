-- uses: backups/manifest_entries.sql
WITH usable AS (SELECT * FROM good_runs WHERE finished_at <= TIMESTAMPTZ '2025-03-23 06:00:00+00'),
since_full AS (SELECT * FROM usable QUALIFY run_id >= max(run_id) FILTER (kind = 'full') OVER (PARTITION BY stanza)),
steps AS (
    SELECT * FROM since_full
    QUALIFY kind = 'full' OR (run_id < max(run_id) FILTER (kind = 'diff') OVER (PARTITION BY stanza)) IS NOT TRUE
)
SELECT stanza, CAST(row_number() OVER (PARTITION BY stanza ORDER BY run_id) AS INT) AS step_no, run_id,
    kind AS backup_type, finished_at
FROM steps
