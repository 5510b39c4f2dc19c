-- uses: catalog/loaded_catalog.sql
WITH cuts AS (
    SELECT unnest(['title_basics', 'basics_genres']) AS table_name, min(line_no) + max(line_no) AS cut FROM title_feed
    UNION ALL SELECT unnest(['name_basics', 'name_professions', 'name_known_for']), min(line_no) + max(line_no) FROM name_feed
    UNION ALL SELECT 'principals', min(line_no) + max(line_no) FROM principal_feed
),
delivered AS (
    SELECT *, CASE WHEN 2 * line_no <= cut THEN 1 ELSE 2 END AS delivery FROM all_offered JOIN cuts USING (table_name)
),
late_parents AS (
    SELECT table_name, row_key[1] AS id FROM delivered
    WHERE table_name IN ('title_basics', 'name_basics') AND NOT invalid
    GROUP BY ALL
    HAVING min(delivery) = 2
),
judged AS (
    SELECT * REPLACE (orphaned OR (delivery = 1 AND table_name NOT IN ('title_basics', 'name_basics') AND (
        tconst IN (SELECT id FROM late_parents WHERE table_name = 'title_basics')
        OR nconst IN (SELECT id FROM late_parents WHERE table_name = 'name_basics')) IS TRUE) AS orphaned)
    FROM delivered
),
outcomes AS (
    SELECT delivery, table_name,
        CASE
            WHEN orphaned THEN 'orphaned'
            WHEN invalid THEN 'invalid'
            WHEN min(delivery) OVER rivals < delivery THEN 'already_stored'
            WHEN row_number() OVER rivals > 1 THEN 'duplicate'
            ELSE 'inserted'
        END AS outcome
    FROM judged
    WINDOW rivals AS (PARTITION BY table_name, row_key, orphaned OR invalid ORDER BY line_no, element_pos)
)
SELECT delivery, table_name, count(outcome) AS offered, count(*) FILTER (outcome = 'orphaned') AS orphaned,
    count(*) FILTER (outcome = 'invalid') AS invalid, count(*) FILTER (outcome = 'already_stored') AS already_stored,
    count(*) FILTER (outcome = 'duplicate') AS duplicate, count(*) FILTER (outcome = 'inserted') AS inserted,
    CAST(sum(inserted) OVER (PARTITION BY table_name ORDER BY delivery) AS BIGINT) AS total_rows
FROM (SELECT table_name, unnest([1, 2]) AS delivery FROM cuts) LEFT JOIN outcomes USING (table_name, delivery)
GROUP BY delivery, table_name
