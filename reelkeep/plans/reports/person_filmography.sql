-- uses: catalog/loaded_catalog.sql
SELECT nconst, primaryname, count(tconst) AS title_count,
    (SELECT count(*) FROM crew_directors WHERE nconst = n.nconst) AS directed_count,
    (SELECT count(*) FROM crew_writers WHERE nconst = n.nconst) AS written_count,
    min(startyear) AS first_year, max(startyear) AS last_year, avg(averagerating) AS mean_rating,
    first(tconst ORDER BY numvotes DESC, tconst) FILTER (numvotes IS NOT NULL) AS top_tconst
FROM name_basics AS n
LEFT JOIN (SELECT tconst, nconst FROM principals UNION FROM crew_directors UNION FROM crew_writers) USING (nconst)
LEFT JOIN title_basics USING (tconst)
LEFT JOIN (FROM ratings WHERE averagerating > 0 AND numvotes > 0) USING (tconst)
GROUP BY nconst, primaryname
