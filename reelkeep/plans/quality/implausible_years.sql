-- uses: catalog/loaded_catalog.sql
SELECT DISTINCT *
FROM (
    SELECT 'credited_before_birth' AS issue, tconst, nconst, startyear AS found_year, birthyear AS earliest_allowed
    FROM principals JOIN title_basics USING (tconst) JOIN name_basics USING (nconst)
    UNION ALL SELECT 'ends_before_start', tconst, NULL, endyear, startyear FROM title_basics
    UNION ALL SELECT 'dies_before_birth', NULL, nconst, deathyear, birthyear FROM name_basics
    UNION ALL SELECT 'episode_before_series', e.tconst, NULL, own.startyear, series.startyear
    FROM episodes AS e JOIN title_basics AS own USING (tconst) JOIN title_basics AS series ON series.tconst = parenttconst
)
WHERE found_year < earliest_allowed
