-- uses: catalog/loaded_catalog.sql
WITH titles AS (
    SELECT *, length(primarytitle) <= 1024 AND length(originaltitle) <= 1024 AS early
    FROM title_basics_offered WHERE NOT invalid
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY early DESC, line_no) = 1
),
genres AS (
    SELECT g.*, t.early AND length(g.primarytitle) <= 1024 AS came_early
    FROM basics_genres_offered AS g JOIN titles AS t USING (tconst) WHERE NOT g.invalid
    QUALIFY row_number() OVER (PARTITION BY tconst, genre ORDER BY came_early DESC, g.line_no) = 1
),
alternatives AS (
    SELECT a.*, t.early AND length(title) <= 1024 AS came_early
    FROM akas_offered AS a JOIN titles AS t ON tconst = titleid WHERE NOT a.invalid
    QUALIFY row_number() OVER (PARTITION BY titleid, ordering ORDER BY came_early DESC, a.line_no) = 1
),
texts AS (
    SELECT 'title_basics' AS table_name, 'primarytitle' AS column_name, primarytitle AS text, early FROM titles
    UNION ALL SELECT 'title_basics', 'originaltitle', originaltitle, early FROM titles
    UNION ALL SELECT 'basics_genres', 'primarytitle', primarytitle, came_early FROM genres
    UNION ALL SELECT 'akas', 'title', title, came_early FROM alternatives
    UNION ALL SELECT 'aka_types', 'type', type, came_early AND length(type) <= 64
        FROM aka_types JOIN alternatives USING (titleid, ordering)
    UNION ALL SELECT 'aka_attributes', 'attribute', attribute, came_early AND length(attribute) <= 256
        FROM aka_attributes JOIN alternatives USING (titleid, ordering)
)
SELECT table_name, column_name, old_limit, count(*) FILTER (early) AS rows_before, count(text) AS rows_after,
    count(*) FILTER (length(text) > old_limit) AS over_limit, CAST(max(length(text)) AS INT) AS max_length
FROM (
    VALUES ('title_basics', 'primarytitle', 1024), ('title_basics', 'originaltitle', 1024),
        ('basics_genres', 'primarytitle', 1024), ('akas', 'title', 1024), ('aka_types', 'type', 64),
        ('aka_attributes', 'attribute', 256)
) AS widened(table_name, column_name, old_limit)
LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, old_limit
