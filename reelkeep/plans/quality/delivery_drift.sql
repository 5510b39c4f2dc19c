WITH first_lines AS (
    SELECT 'title_feed' AS feed_name, * FROM title_feed
    UNION ALL BY NAME SELECT 'name_feed' AS feed_name, * FROM name_feed
    UNION ALL BY NAME SELECT 'aka_feed' AS feed_name, * FROM aka_feed
    UNION ALL BY NAME SELECT 'crew_feed' AS feed_name, * FROM crew_feed
    UNION ALL BY NAME SELECT 'episode_feed' AS feed_name, * FROM episode_feed
    UNION ALL BY NAME SELECT 'principal_feed' AS feed_name, * FROM principal_feed
    UNION ALL BY NAME SELECT 'rating_feed' AS feed_name, * FROM rating_feed
),
fields AS (
    SELECT delivered_at, feed_name, column_name, regexp_replace(coalesce(field, ''), $padding, '', 'g') AS field
    FROM (FROM first_lines UNION ALL BY NAME FROM feed_updates)
        UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (line_no, delivered_at, feed_name))))
),
forms AS (
    SELECT delivered_at, feed_name, column_name,
        CASE WHEN field IN ('', '\N') THEN 1
            WHEN TRY_CAST(regexp_extract(field, $integer) AS BIGINT) IS NOT NULL THEN 2
            WHEN regexp_matches(field, $decimal) THEN 3 ELSE 4 END AS form
    FROM fields SEMI JOIN (
        SELECT table_name AS feed_name, column_name FROM information_schema.columns WHERE suffix(table_name, '_feed')
    ) AS declared USING (feed_name, column_name)
),
counts AS (
    SELECT delivered_at, feed_name, column_name, asked, count(*) AS lines, count(*) FILTER (form = asked) AS hits
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS asked FROM forms)
    GROUP BY ALL
),
rises AS (
    SELECT later.*, earlier.lines AS first_lines, later.hits * earlier.lines - earlier.hits * later.lines AS rise
    FROM (FROM counts WHERE delivered_at IS NOT NULL) AS later
    LEFT JOIN (FROM counts WHERE delivered_at IS NULL) AS earlier USING (feed_name, column_name, asked)
)
SELECT delivered_at, feed_name, column_name, lines AS line_count, sum(abs(rise) / lines / first_lines) / 2 AS drift,
    first(['missing', 'integer', 'decimal', 'text'][asked] ORDER BY rise DESC, asked) FILTER (rise > 0) AS grown_form
FROM rises
GROUP BY delivered_at, feed_name, column_name, lines
