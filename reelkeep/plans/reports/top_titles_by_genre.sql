-- uses: catalog/loaded_catalog.sql
SELECT genre, titletype,
    CAST(row_number() OVER (PARTITION BY genre, titletype ORDER BY averagerating DESC, numvotes DESC, tconst) AS INT) AS chart_rank,
    tconst, t.primarytitle, averagerating, numvotes
FROM title_basics AS t JOIN ratings USING (tconst) JOIN basics_genres USING (tconst)
WHERE numvotes >= 100 AND averagerating BETWEEN 1 AND 10
QUALIFY chart_rank <= 10
