-- uses: backups/log_entries.sql
SELECT * EXCLUDE (wal_start, wal_stop) FROM valid_posts
