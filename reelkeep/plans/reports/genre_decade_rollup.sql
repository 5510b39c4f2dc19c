-- uses: catalog/loaded_catalog.sql
WITH placed AS (
    SELECT tconst, genre, CAST(floor(startyear / 10) * 10 AS INT) AS decade,
        unnest(['genre_decade', 'genre', 'decade', 'total']) AS level_name
    FROM title_basics LEFT JOIN basics_genres USING (tconst)
),
members AS (
    SELECT DISTINCT level_name, CASE WHEN level_name LIKE 'genre%' THEN genre END AS genre,
        CASE WHEN level_name LIKE '%decade' THEN decade END AS decade, tconst
    FROM placed
)
SELECT level_name, genre, decade, count(*) AS title_count, count(numvotes) AS rated_count,
    CAST(coalesce(sum(numvotes), 0) AS BIGINT) AS total_votes, avg(averagerating) AS mean_rating
FROM members LEFT JOIN (FROM ratings WHERE averagerating > 0 AND numvotes > 0) USING (tconst)
GROUP BY level_name, genre, decade
