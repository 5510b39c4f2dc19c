-- uses: catalog/loaded_catalog.sql
SELECT table_name, split_part(broken, ' ', 1) AS rule_name, split_part(broken, ' ', 2) AS column_name, count(*) AS violations
FROM (
    SELECT table_name, unnest([
        CASE WHEN ordering IS NULL AND (table_name LIKE 'aka%' OR table_name = 'principals') THEN 'not_null ordering' END,
        CASE WHEN parenttconst IS NULL AND table_name = 'episodes' THEN 'not_null parenttconst' END,
        CASE WHEN length(tconst) > 20 THEN 'length tconst' END,
        CASE WHEN length(nconst) > 20 THEN 'length nconst' END,
        CASE WHEN length(titleid) > 20 THEN 'length titleid' END,
        CASE WHEN length(parenttconst) > 20 THEN 'length parenttconst' END,
        CASE WHEN length(titletype) > 64 THEN 'length titletype' END,
        CASE WHEN length(genre) > 64 THEN 'length genre' END,
        CASE WHEN length(profession) > 64 THEN 'length profession' END,
        CASE WHEN length(region) > 64 THEN 'length region' END,
        CASE WHEN length(category) > 64 THEN 'length category' END,
        CASE WHEN length(primaryname) > 512 THEN 'length primaryname' END,
        CASE WHEN length(job) > 512 THEN 'length job' END,
        CASE WHEN startyear NOT BETWEEN -32768 AND 32767 THEN 'range startyear' END,
        CASE WHEN endyear NOT BETWEEN -32768 AND 32767 THEN 'range endyear' END,
        CASE WHEN birthyear NOT BETWEEN -32768 AND 32767 THEN 'range birthyear' END,
        CASE WHEN deathyear NOT BETWEEN -32768 AND 32767 THEN 'range deathyear' END,
        CASE WHEN runtimeminutes NOT BETWEEN -2147483648 AND 2147483647 THEN 'range runtimeminutes' END,
        CASE WHEN ordering NOT BETWEEN -2147483648 AND 2147483647 THEN 'range ordering' END,
        CASE WHEN seasonnumber NOT BETWEEN -2147483648 AND 2147483647 THEN 'range seasonnumber' END,
        CASE WHEN episodenumber NOT BETWEEN -2147483648 AND 2147483647 THEN 'range episodenumber' END,
        CASE WHEN numvotes NOT BETWEEN -2147483648 AND 2147483647 THEN 'range numvotes' END,
        CASE WHEN abs(averagerating) > 99.9 THEN 'range averagerating' END,
        CASE WHEN tconst IS NOT NULL AND table_name <> 'title_basics' AND NOT has_title THEN 'foreign_key tconst' END,
        CASE WHEN nconst IS NOT NULL AND table_name <> 'name_basics' AND NOT has_person THEN 'foreign_key nconst' END,
        CASE WHEN parenttconst IS NOT NULL AND NOT has_series THEN 'foreign_key parenttconst' END,
        CASE WHEN table_name = 'akas' AND orphaned THEN 'foreign_key titleid' END,
        CASE WHEN table_name IN ('aka_types', 'aka_attributes') AND orphaned AND ordering IS NOT NULL
            THEN 'foreign_key titleid,ordering' END,
        CASE WHEN is_repeat AND list_count(row_key) = len(row_key) THEN 'primary_key ' || key_name END
    ]) AS broken
    FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name, row_key) > 1 AS is_repeat,
            tconst IN (SELECT tconst FROM title_basics) AS has_title,
            parenttconst IN (SELECT tconst FROM title_basics) AS has_series,
            nconst IN (SELECT nconst FROM name_basics) AS has_person
        FROM all_offered
    )
    JOIN (
        VALUES ('title_basics', 'tconst'), ('basics_genres', 'tconst,genre'), ('name_basics', 'nconst'),
            ('name_professions', 'nconst,profession'), ('name_known_for', 'nconst,tconst'),
            ('akas', 'titleid,ordering'), ('aka_types', 'titleid,ordering,type'),
            ('aka_attributes', 'titleid,ordering,attribute'), ('crew_directors', 'tconst,nconst'),
            ('crew_writers', 'tconst,nconst'), ('episodes', 'tconst'), ('principals', 'tconst,ordering'),
            ('ratings', 'tconst')
    ) AS key_names(table_name, key_name) USING (table_name)
)
WHERE broken IS NOT NULL
GROUP BY ALL
