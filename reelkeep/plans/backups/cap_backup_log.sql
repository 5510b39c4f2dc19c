-- uses: backups/log_entries.sql
SELECT CAST(row_number() OVER (ORDER BY origin = 'post' DESC, source_id DESC) AS INT) AS recency, *
FROM (
    SELECT 'stored' AS origin, entry_no AS source_id, log_id FROM backup_log LEFT JOIN valid_entries USING (entry_no)
    UNION ALL SELECT 'post', post_id, log_id FROM valid_posts
)
QUALIFY recency <= 500
