-- uses: catalog/loaded_catalog.sql
SELECT *, lag(CASE WHEN seasonnumber IS NOT NULL THEN weighted_rating END)
    OVER (PARTITION BY parenttconst ORDER BY seasonnumber NULLS FIRST) AS previous_rating
FROM (
    SELECT parenttconst, seasonnumber, series.primarytitle AS series_title, count(*) AS episode_count,
        CAST(sum(own.runtimeminutes) AS BIGINT) AS total_minutes, count(numvotes) AS rated_count,
        sum(averagerating * numvotes)::DOUBLE / sum(numvotes) AS weighted_rating
    FROM episodes
    JOIN title_basics AS own USING (tconst)
    LEFT JOIN (FROM ratings WHERE averagerating > 0 AND numvotes > 0) USING (tconst)
    JOIN title_basics AS series ON series.tconst = parenttconst
    GROUP BY ALL
)
