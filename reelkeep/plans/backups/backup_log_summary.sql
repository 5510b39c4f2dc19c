-- uses: backups/log_entries.sql
SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS backup_day,
    translate(backup_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS backup_type,
    count(*) AS backups, count(DISTINCT stanza) AS stanzas, TRY_CAST(sum(repo_size_bytes) AS BIGINT) AS repo_bytes,
    TRY_CAST(sum(db_backup_bytes) AS BIGINT) AS db_bytes, avg(duration_sec) AS mean_duration_sec
FROM (
    SELECT * FROM log_records WHERE logged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stanza, backup_type, label, logged_at ORDER BY origin = 'post', source_id) = 1
)
GROUP BY 1, 2
