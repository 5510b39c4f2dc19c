-- The outer joins give an empty feed one row without a line, so that its columns still appear.
WITH cells AS (
    SELECT 'title_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN title_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'name_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN name_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'aka_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN aka_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'crew_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN crew_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'episode_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN episode_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'principal_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN principal_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'rating_feed' AS feed_name, * FROM (SELECT f.* FROM (SELECT 1) LEFT JOIN rating_feed AS f ON true)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
measured AS (
    SELECT *, regexp_replace(raw, $padding, '', 'g') AS trimmed, nullif(nullif(trimmed, ''), '\N') AS cleaned,
        TRY_CAST(regexp_extract(cleaned, $integer) AS BIGINT) AS number
    FROM cells
)
SELECT feed_name, column_name, count(line_no) AS row_count, count(line_no) - count(raw) AS null_count,
    count(line_no) - count(cleaned) AS missing_count, count(*) FILTER (raw <> trimmed) AS padded_count,
    count(DISTINCT cleaned) AS distinct_count, CAST(max(length(cleaned)) AS INT) AS max_length,
    count(number) AS integer_count, min(number) AS min_integer, max(number) AS max_integer
FROM measured
GROUP BY feed_name, column_name
