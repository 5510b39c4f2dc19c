-- uses: catalog/loaded_catalog.sql
WITH RECURSIVE titles AS (
    SELECT tconst FROM title_basics JOIN ratings USING (tconst) WHERE NOT isadult AND numvotes >= 100
    UNION SELECT parenttconst FROM episodes JOIN titles USING (tconst)
),
people AS (
    SELECT nconst
    FROM (SELECT tconst, nconst FROM principals UNION FROM crew_directors UNION FROM crew_writers)
    WHERE tconst IN (FROM titles)
),
verdicts AS (
    SELECT 'title_basics' AS table_name, tconst IN (FROM titles) AS kept FROM title_basics
    UNION ALL SELECT 'basics_genres', tconst IN (FROM titles) FROM basics_genres
    UNION ALL SELECT 'name_basics', nconst IN (FROM people) FROM name_basics
    UNION ALL SELECT 'name_professions', nconst IN (FROM people) FROM name_professions
    UNION ALL SELECT 'name_known_for', tconst IN (FROM titles) AND nconst IN (FROM people) FROM name_known_for
    UNION ALL SELECT 'akas', titleid IN (FROM titles) FROM akas
    UNION ALL SELECT 'aka_types', titleid IN (FROM titles) FROM aka_types
    UNION ALL SELECT 'aka_attributes', titleid IN (FROM titles) FROM aka_attributes
    UNION ALL SELECT 'crew_directors', tconst IN (FROM titles) FROM crew_directors
    UNION ALL SELECT 'crew_writers', tconst IN (FROM titles) FROM crew_writers
    UNION ALL SELECT 'episodes', tconst IN (FROM titles) FROM episodes
    UNION ALL SELECT 'principals', tconst IN (FROM titles) FROM principals
    UNION ALL SELECT 'ratings', tconst IN (FROM titles) FROM ratings
)
SELECT table_name, count(kept) AS source_rows, count(*) FILTER (kept) AS kept_rows
FROM table_names LEFT JOIN verdicts USING (table_name)
GROUP BY table_name
