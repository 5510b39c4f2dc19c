-- uses: catalog/loaded_catalog.sql
-- uses: people/judged_requests.sql
SELECT tconst, CAST(ordering AS INT) AS ordering, nconst, category, job, characters, line_no
FROM principals_offered ANTI JOIN principals USING (tconst, ordering)
WHERE orphaned AND NOT invalid AND tconst IN (SELECT tconst FROM title_basics)
    AND nconst IN (SELECT nconst FROM accepted_writes)
QUALIFY row_number() OVER (PARTITION BY tconst, ordering ORDER BY line_no) = 1
