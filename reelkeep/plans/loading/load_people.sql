-- uses: catalog/loaded_catalog.sql
SELECT *,
    (SELECT coalesce(string_agg(profession, ',' ORDER BY profession), '') FROM name_professions WHERE nconst = n.nconst) AS professions,
    (SELECT coalesce(string_agg(tconst, ',' ORDER BY tconst), '') FROM name_known_for WHERE nconst = n.nconst) AS known_for
FROM name_basics AS n
