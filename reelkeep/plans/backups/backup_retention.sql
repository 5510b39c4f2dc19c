-- uses: backups/manifest_entries.sql
WITH linked AS (
    SELECT run_id, stanza, kind, max(run_id) FILTER (kind = 'full') OVER so_far AS full_id,
        max(run_id) FILTER (kind <> 'incr') OVER so_far AS base_id
    FROM good_runs
    WINDOW so_far AS (PARTITION BY stanza ORDER BY run_id)
),
kept_fulls AS (
    SELECT run_id FROM linked WHERE kind = 'full' QUALIFY row_number() OVER (PARTITION BY stanza ORDER BY run_id DESC) <= 2
),
newest_bases AS (
    SELECT * FROM linked WHERE kind <> 'incr' QUALIFY row_number() OVER (PARTITION BY stanza ORDER BY run_id DESC) <= 3
)
SELECT run_id, stanza, kind AS backup_type,
    (base_id IN (FROM kept_fulls UNION SELECT run_id FROM newest_bases WHERE full_id IN (FROM kept_fulls))) IS NOT TRUE AS expired
FROM linked
