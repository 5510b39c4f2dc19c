-- uses: catalog/loaded_catalog.sql
SELECT feed_name, key_id, TRY_CAST(regexp_extract(ordering, $integer) AS BIGINT) AS key_ordering, count(*) AS line_count,
    count(DISTINCT content) AS versions, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (
    SELECT 'title_feed' AS feed_name, line_no, tconst AS key_id, '0' AS ordering,
        [titletype, primarytitle, originaltitle, isadult, startyear, endyear, runtimeminutes, genres] AS content
    FROM title_lines
    UNION ALL SELECT 'name_feed', line_no, nconst, '0', [primaryname, birthyear, deathyear, primaryprofession, knownfortitles] FROM name_lines
    UNION ALL SELECT 'aka_feed', line_no, titleid, ordering, [title, region, language, types, attributes, isoriginaltitle] FROM aka_lines
    UNION ALL SELECT 'crew_feed', line_no, tconst, '0', [directors, writers] FROM crew_lines
    UNION ALL SELECT 'episode_feed', line_no, tconst, '0', [parenttconst, seasonnumber, episodenumber] FROM episode_lines
    UNION ALL SELECT 'principal_feed', line_no, tconst, ordering,
        [nullif(nullif(regexp_replace(nconst, $padding, '', 'g'), ''), '\N'), category, job, characters] FROM principal_lines
    UNION ALL SELECT 'rating_feed', line_no, tconst, '0', [averagerating, numvotes] FROM rating_lines
)
WHERE key_ordering IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
