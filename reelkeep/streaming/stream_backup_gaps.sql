-- uses: backups/manifest_entries.sql
SELECT run_id, stanza, started_at AS gap_start,
    coalesce(lead(started_at) OVER in_time, (SELECT max(started_at) FROM backup_runs)) AS gap_end,
    lead(run_id) OVER in_time AS next_run_id
FROM good_runs
WINDOW in_time AS (PARTITION BY stanza ORDER BY started_at, run_id)
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 36 * 3600e6
