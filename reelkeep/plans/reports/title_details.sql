-- uses: catalog/loaded_catalog.sql
SELECT tconst, titletype, primarytitle, startyear,
    (SELECT coalesce(string_agg(genre, ',' ORDER BY genre), '') FROM basics_genres WHERE tconst = t.tconst) AS genres,
    averagerating, numvotes,
    (SELECT coalesce(string_agg(primaryname, ';' ORDER BY nconst), '')
        FROM crew_directors JOIN name_basics USING (nconst) WHERE tconst = t.tconst) AS director_names,
    (SELECT s.primarytitle FROM episodes AS e JOIN title_basics AS s ON s.tconst = parenttconst
        WHERE e.tconst = t.tconst) AS series_title,
    (SELECT count(*) FROM akas WHERE titleid = t.tconst) AS aka_count,
    (SELECT count(*) FROM principals WHERE tconst = t.tconst) AS credit_count,
    (SELECT count(*) FROM crew_writers WHERE tconst = t.tconst) AS writer_count,
    (SELECT count(*) FROM episodes WHERE parenttconst = t.tconst) AS episode_count
FROM title_basics AS t LEFT JOIN ratings USING (tconst)
