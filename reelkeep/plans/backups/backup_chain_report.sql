-- uses: backups/manifest_entries.sql
SELECT run_id, stanza, kind AS backup_type,
    CASE kind WHEN 'diff' THEN max(run_id) FILTER (kind = 'full') OVER so_far WHEN 'incr' THEN lag(run_id) OVER so_far END AS parent_run_id,
    max(run_id) FILTER (kind = 'full') OVER so_far AS full_run_id, repo_size_bytes,
    TRY_CAST(sum(coalesce(repo_size_bytes, 0)) OVER so_far AS BIGINT) AS running_bytes,
    TRY_CAST(sum(coalesce(repo_size_bytes, 0)) OVER (PARTITION BY stanza) AS BIGINT) AS stanza_bytes
FROM described_runs
WINDOW so_far AS (PARTITION BY stanza ORDER BY run_id)
