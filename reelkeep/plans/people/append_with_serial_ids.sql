-- uses: catalog/loaded_catalog.sql
SELECT nconst, row_number() OVER (ORDER BY append_no, place) AS person_id, append_no
FROM (
    SELECT nconst, 1 AS append_no, min(line_no) AS place FROM name_basics_offered WHERE NOT invalid GROUP BY nconst
    UNION ALL SELECT nconst, 2, min(lsn) FROM person_changes ANTI JOIN name_basics USING (nconst) GROUP BY nconst
)
