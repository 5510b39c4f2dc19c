-- The catalogue that the feeds describe. For each table, <table>_offered holds every offered row
-- with the flags orphaned and invalid, and <table> holds the rows that a load stores.
title_lines AS (
    SELECT line_no, coalesce(tconst, '') AS tconst,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, tconst)), $padding, '', 'g'), ''), '\N')
    FROM title_feed
),
name_lines AS (
    SELECT line_no, coalesce(nconst, '') AS nconst,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, nconst)), $padding, '', 'g'), ''), '\N')
    FROM name_feed
),
aka_lines AS (
    SELECT line_no, coalesce(titleid, '') AS titleid,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, titleid)), $padding, '', 'g'), ''), '\N')
    FROM aka_feed
),
crew_lines AS (
    SELECT line_no, coalesce(tconst, '') AS tconst,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, tconst)), $padding, '', 'g'), ''), '\N')
    FROM crew_feed
),
episode_lines AS (
    SELECT line_no, coalesce(tconst, '') AS tconst,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, tconst)), $padding, '', 'g'), ''), '\N')
    FROM episode_feed
),
principal_lines AS (
    SELECT line_no, coalesce(tconst, '') AS tconst, coalesce(nconst, '') AS nconst,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, tconst, nconst)), $padding, '', 'g'), ''), '\N')
    FROM principal_feed
),
rating_lines AS (
    SELECT line_no, coalesce(tconst, '') AS tconst,
        nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (line_no, tconst)), $padding, '', 'g'), ''), '\N')
    FROM rating_feed
),
list_pieces AS NOT MATERIALIZED (
    SELECT field, line_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (
        SELECT 'genres' AS field, line_no, string_split(genres, ',') AS pieces FROM title_lines
        UNION ALL SELECT 'professions', line_no, string_split(primaryprofession, ',') FROM name_lines
        UNION ALL SELECT 'known_for', line_no, string_split(knownfortitles, ',') FROM name_lines
        UNION ALL SELECT 'types', line_no, string_split(types, ',') FROM aka_lines
        UNION ALL SELECT 'attributes', line_no, string_split(attributes, ',') FROM aka_lines
        UNION ALL SELECT 'directors', line_no, string_split(directors, ',') FROM crew_lines
        UNION ALL SELECT 'writers', line_no, string_split(writers, ',') FROM crew_lines
    )
),
list_elements AS (
    SELECT field, line_no, regexp_replace(piece, $padding, '', 'g') AS element,
        CAST(row_number() OVER (PARTITION BY field, line_no ORDER BY piece_no) - 1 AS INT) AS element_pos
    FROM list_pieces
    WHERE element <> ''
),
title_basics_offered AS (
    SELECT *, 0 AS element_pos, false AS orphaned,
        (length(tconst) > 20 OR length(titletype) > 64
            OR startyear NOT BETWEEN -32768 AND 32767 OR endyear NOT BETWEEN -32768 AND 32767
            OR runtimeminutes NOT BETWEEN -2147483648 AND 2147483647) IS TRUE AS invalid
    FROM (
        SELECT line_no, tconst,
            coalesce(COLUMNS(['titletype', 'primarytitle', 'originaltitle']), '\N'),
            (isadult = '1') IS TRUE AS isadult,
            TRY_CAST(regexp_extract(COLUMNS(['startyear', 'endyear', 'runtimeminutes']), $integer) AS BIGINT)
        FROM title_lines
    )
),
title_basics AS (
    SELECT tconst, titletype, primarytitle, originaltitle, isadult,
        CAST(COLUMNS(['startyear', 'endyear']) AS SMALLINT), CAST(runtimeminutes AS INT) AS runtimeminutes
    FROM title_basics_offered
    WHERE NOT invalid
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no) = 1
),
basics_genres_offered AS (
    SELECT line_no, element_pos, tconst, coalesce(primarytitle, '\N') AS primarytitle, element AS genre,
        tconst NOT IN (SELECT tconst FROM title_basics) AS orphaned, length(element) > 64 AS invalid
    FROM title_lines JOIN list_elements USING (line_no)
    WHERE field = 'genres'
),
basics_genres AS (
    SELECT tconst, arg_min(primarytitle, line_no) AS primarytitle, genre
    FROM basics_genres_offered
    WHERE NOT orphaned AND NOT invalid
    GROUP BY tconst, genre
),
name_basics_offered AS (
    SELECT *, 0 AS element_pos, false AS orphaned,
        (length(nconst) > 20 OR length(primaryname) > 512 OR birthyear NOT BETWEEN -32768 AND 32767
            OR deathyear NOT BETWEEN -32768 AND 32767) IS TRUE AS invalid
    FROM (
        SELECT line_no, nconst, coalesce(primaryname, '\N') AS primaryname,
            TRY_CAST(regexp_extract(COLUMNS(['birthyear', 'deathyear']), $integer) AS BIGINT)
        FROM name_lines
    )
),
name_basics AS (
    SELECT nconst, primaryname, CAST(COLUMNS(['birthyear', 'deathyear']) AS SMALLINT)
    FROM name_basics_offered
    WHERE NOT invalid
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY line_no) = 1
),
name_professions_offered AS (
    SELECT line_no, element_pos, nconst, element AS profession,
        nconst NOT IN (SELECT nconst FROM name_basics) AS orphaned, length(element) > 64 AS invalid
    FROM name_lines JOIN list_elements USING (line_no)
    WHERE field = 'professions'
),
name_professions AS (
    SELECT DISTINCT nconst, profession FROM name_professions_offered WHERE NOT orphaned AND NOT invalid
),
name_known_for_offered AS (
    SELECT line_no, element_pos, nconst, element AS tconst, false AS invalid,
        nconst NOT IN (SELECT nconst FROM name_basics)
            OR element NOT IN (SELECT tconst FROM title_basics) AS orphaned
    FROM name_lines JOIN list_elements USING (line_no)
    WHERE field = 'known_for'
),
name_known_for AS (SELECT DISTINCT nconst, tconst FROM name_known_for_offered WHERE NOT orphaned),
akas_offered AS (
    SELECT *, 0 AS element_pos, titleid NOT IN (SELECT tconst FROM title_basics) AS orphaned,
        (TRY_CAST(ordering AS INT) IS NULL OR length(region) > 64) IS TRUE AS invalid
    FROM (
        SELECT line_no, titleid, TRY_CAST(regexp_extract(ordering, $integer) AS BIGINT) AS ordering,
            coalesce(title, '\N') AS title, region, (isoriginaltitle = '1') IS TRUE AS isoriginaltitle
        FROM aka_lines
    )
),
akas AS (
    SELECT titleid, CAST(ordering AS INT) AS ordering, title, region, isoriginaltitle
    FROM akas_offered
    WHERE NOT orphaned AND NOT invalid
    QUALIFY row_number() OVER (PARTITION BY titleid, ordering ORDER BY line_no) = 1
),
aka_elements AS (
    SELECT e.*, line.titleid, line.ordering, akas.titleid IS NULL AS orphaned, false AS invalid
    FROM akas_offered AS line
    JOIN list_elements AS e USING (line_no)
    LEFT JOIN akas ON akas.titleid = line.titleid AND akas.ordering = line.ordering
),
aka_types_offered AS (SELECT *, element AS type FROM aka_elements WHERE field = 'types'),
aka_types AS (
    SELECT DISTINCT titleid, CAST(ordering AS INT) AS ordering, type FROM aka_types_offered WHERE NOT orphaned
),
aka_attributes_offered AS (SELECT *, element AS attribute FROM aka_elements WHERE field = 'attributes'),
aka_attributes AS (
    SELECT DISTINCT titleid, CAST(ordering AS INT) AS ordering, attribute
    FROM aka_attributes_offered
    WHERE NOT orphaned
),
crew_elements AS (
    SELECT field, line_no, element_pos, tconst, element AS nconst, false AS invalid,
        tconst NOT IN (SELECT tconst FROM title_basics)
            OR element NOT IN (SELECT nconst FROM name_basics) AS orphaned
    FROM crew_lines JOIN list_elements USING (line_no)
),
crew_directors_offered AS (SELECT * FROM crew_elements WHERE field = 'directors'),
crew_directors AS (SELECT DISTINCT tconst, nconst FROM crew_directors_offered WHERE NOT orphaned),
crew_writers_offered AS (SELECT * FROM crew_elements WHERE field = 'writers'),
crew_writers AS (SELECT DISTINCT tconst, nconst FROM crew_writers_offered WHERE NOT orphaned),
episodes_offered AS (
    SELECT *, 0 AS element_pos,
        tconst NOT IN (SELECT tconst FROM title_basics)
            OR (parenttconst IS NOT NULL AND parenttconst NOT IN (SELECT tconst FROM title_basics)) AS orphaned,
        (parenttconst IS NULL OR seasonnumber NOT BETWEEN -2147483648 AND 2147483647
            OR episodenumber NOT BETWEEN -2147483648 AND 2147483647) IS TRUE AS invalid
    FROM (
        SELECT line_no, tconst, parenttconst,
            TRY_CAST(regexp_extract(COLUMNS(['seasonnumber', 'episodenumber']), $integer) AS BIGINT)
        FROM episode_lines
    )
),
episodes AS (
    SELECT tconst, parenttconst, CAST(COLUMNS(['seasonnumber', 'episodenumber']) AS INT)
    FROM episodes_offered
    WHERE NOT orphaned AND NOT invalid
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no) = 1
),
principals_offered AS (
    SELECT *, 0 AS element_pos,
        tconst NOT IN (SELECT tconst FROM title_basics)
            OR nconst NOT IN (SELECT nconst FROM name_basics) AS orphaned,
        (TRY_CAST(ordering AS INT) IS NULL OR length(category) > 64 OR length(job) > 512) IS TRUE AS invalid
    FROM (
        SELECT line_no, tconst, TRY_CAST(regexp_extract(ordering, $integer) AS BIGINT) AS ordering,
            nconst, coalesce(category, '\N') AS category, job, characters
        FROM principal_lines
    )
),
principals_with_lines AS (
    SELECT tconst, CAST(ordering AS INT) AS ordering, nconst, category, job, characters, line_no
    FROM principals_offered
    WHERE NOT orphaned AND NOT invalid
    QUALIFY row_number() OVER (PARTITION BY tconst, ordering ORDER BY line_no) = 1
),
principals AS (SELECT * EXCLUDE (line_no) FROM principals_with_lines),
ratings_offered AS (
    SELECT *, 0 AS element_pos, tconst NOT IN (SELECT tconst FROM title_basics) AS orphaned,
        abs(averagerating) > 99.9 OR TRY_CAST(numvotes AS INT) IS NULL AS invalid
    FROM (
        SELECT line_no, tconst,
            CASE WHEN regexp_matches(averagerating, $decimal)
                THEN coalesce(TRY_CAST(averagerating AS DECIMAL(18, 1)), 100) ELSE 0 END AS averagerating,
            coalesce(TRY_CAST(regexp_extract(numvotes, $integer) AS BIGINT), 0) AS numvotes
        FROM rating_lines
    )
),
ratings AS (
    SELECT tconst, CAST(averagerating AS DECIMAL(3, 1)) AS averagerating, CAST(numvotes AS INT) AS numvotes
    FROM ratings_offered
    WHERE NOT orphaned AND NOT invalid
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no) = 1
),
table_names AS (
    SELECT unnest([
        'title_basics', 'basics_genres', 'name_basics', 'name_professions', 'name_known_for', 'akas',
        'aka_types', 'aka_attributes', 'crew_directors', 'crew_writers', 'episodes', 'principals', 'ratings'
    ]) AS table_name
),
all_offered AS (
    SELECT 'title_basics' AS table_name, [tconst] AS row_key, * FROM title_basics_offered
    UNION ALL BY NAME SELECT 'basics_genres' AS table_name, [tconst, genre] AS row_key, * FROM basics_genres_offered
    UNION ALL BY NAME SELECT 'name_basics' AS table_name, [nconst] AS row_key, * FROM name_basics_offered
    UNION ALL BY NAME SELECT 'name_professions' AS table_name, [nconst, profession] AS row_key, * FROM name_professions_offered
    UNION ALL BY NAME SELECT 'name_known_for' AS table_name, [nconst, tconst] AS row_key, * FROM name_known_for_offered
    UNION ALL BY NAME SELECT 'akas' AS table_name, [titleid, ordering::TEXT] AS row_key, * FROM akas_offered
    UNION ALL BY NAME SELECT 'aka_types' AS table_name, [titleid, ordering::TEXT, type] AS row_key, * FROM aka_types_offered
    UNION ALL BY NAME SELECT 'aka_attributes' AS table_name, [titleid, ordering::TEXT, attribute] AS row_key, * FROM aka_attributes_offered
    UNION ALL BY NAME SELECT 'crew_directors' AS table_name, [tconst, nconst] AS row_key, * FROM crew_directors_offered
    UNION ALL BY NAME SELECT 'crew_writers' AS table_name, [tconst, nconst] AS row_key, * FROM crew_writers_offered
    UNION ALL BY NAME SELECT 'episodes' AS table_name, [tconst] AS row_key, * FROM episodes_offered
    UNION ALL BY NAME SELECT 'principals' AS table_name, [tconst, ordering::TEXT] AS row_key, * FROM principals_offered
    UNION ALL BY NAME SELECT 'ratings' AS table_name, [tconst] AS row_key, * FROM ratings_offered
),
load_outcomes AS (
    SELECT table_name, line_no, element_pos, min(line_no) OVER rivals AS kept_line_no,
        CASE
            WHEN orphaned THEN 'orphaned'
            WHEN invalid THEN 'invalid'
            WHEN row_number() OVER rivals > 1 THEN 'duplicate'
            ELSE 'inserted'
        END AS outcome
    FROM all_offered
    WINDOW rivals AS (PARTITION BY table_name, row_key, orphaned OR invalid ORDER BY line_no, element_pos)
)
