-- uses: catalog/loaded_catalog.sql
-- uses: people/replica_states.sql
SELECT *, source_lsn - copy_lsn AS lsn_lag
FROM (
    SELECT count(source) AS source_rows, count(copy) AS copy_rows, count(*) FILTER (copy IS NULL) AS missing_rows,
        count(*) FILTER (source IS NULL) AS extra_rows,
        count(*) FILTER (source IS NOT NULL AND copy IS NOT NULL AND source IS DISTINCT FROM copy) AS different_rows,
        (SELECT max(lsn) FROM early_changes) AS source_lsn,
        (SELECT max(lsn) FROM early_changes WHERE arrived) AS copy_lsn
    FROM on_primary FULL JOIN on_standby USING (nconst)
)
