-- uses: backups/log_entries.sql
-- uses: backups/manifest_entries.sql
SELECT run_id, run.stanza, run.label, count(post_id) AS post_count, min(post_id) AS first_post_id
FROM described_runs AS run
LEFT JOIN (SELECT * FROM valid_posts JOIN backup_posts USING (post_id) WHERE label <> '') AS post
    ON post.stanza = run.stanza AND post.label = run.label
    AND received_at BETWEEN started_at AND started_at + INTERVAL 3 HOUR
GROUP BY ALL
