-- uses: backups/log_entries.sql
SELECT * FROM valid_posts ORDER BY post_id DESC LIMIT 500
