-- uses: catalog/loaded_catalog.sql
SELECT id_kind, missing_id, count(*) AS reference_count, count(DISTINCT feed) AS feed_count,
    CASE id_kind WHEN 'title' THEN missing_id IN (SELECT tconst FROM title_lines)
        ELSE missing_id IN (SELECT nconst FROM name_lines) END AS rejected_parent
FROM (
    SELECT 'title' AS id_kind, titleid AS missing_id, 'aka' AS feed FROM aka_lines
    UNION ALL SELECT 'title', tconst, 'crew' FROM crew_lines
    UNION ALL SELECT 'title', tconst, 'episode' FROM episode_lines
    UNION ALL SELECT 'title', parenttconst, 'episode' FROM episode_lines WHERE parenttconst IS NOT NULL
    UNION ALL SELECT 'title', tconst, 'principal' FROM principal_lines
    UNION ALL SELECT 'title', tconst, 'rating' FROM rating_lines
    UNION ALL SELECT 'title', element, 'name' FROM list_elements WHERE field = 'known_for'
    UNION ALL SELECT 'person', nconst, 'principal' FROM principal_lines
    UNION ALL SELECT 'person', element, 'crew' FROM list_elements WHERE field IN ('directors', 'writers')
)
ANTI JOIN (
    SELECT 'title' AS id_kind, tconst AS missing_id FROM title_basics UNION ALL SELECT 'person', nconst FROM name_basics
) USING (id_kind, missing_id)
GROUP BY id_kind, missing_id
