-- uses: catalog/loaded_catalog.sql
-- uses: people/replica_states.sql
SELECT nconst, lost_changes, first_lost_lsn,
    CASE WHEN source IS NOT DISTINCT FROM copy THEN 'none' WHEN copy IS NULL THEN 'insert'
        WHEN source IS NULL THEN 'delete' ELSE 'update' END AS repair_action,
    source.*
FROM (
    SELECT nconst, count(DISTINCT lsn) AS lost_changes, min(lsn) AS first_lost_lsn
    FROM early_changes WHERE NOT arrived GROUP BY nconst
)
LEFT JOIN on_primary USING (nconst)
LEFT JOIN on_standby USING (nconst)
