-- uses: backups/log_entries.sql
SELECT * EXCLUDE (wal_start, wal_stop)
FROM (SELECT entry_no, CAST(row_number() OVER (ORDER BY entry_no DESC) AS INT) AS recency FROM backup_log)
JOIN valid_entries USING (entry_no)
WHERE recency <= 50
