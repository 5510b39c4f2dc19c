-- uses: backups/log_entries.sql
SELECT * FROM valid_entries
