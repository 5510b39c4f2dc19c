-- uses: catalog/loaded_catalog.sql
WITH casts AS (SELECT *, count(*) OVER (PARTITION BY nconst) AS titles FROM (SELECT DISTINCT tconst, nconst FROM principals))
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles,
    count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM casts AS a JOIN casts AS b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst, a.titles, b.titles
HAVING count(*) >= 3
