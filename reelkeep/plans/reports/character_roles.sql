-- uses: catalog/loaded_catalog.sql
WITH elements AS (
    SELECT tconst, nconst, unnest(json_extract(
        CASE WHEN json_valid(characters) AND NOT regexp_matches(characters, $lenient_json) THEN characters END, '$[*]'
    )) AS element
    FROM principals
)
SELECT nconst, regexp_replace(element ->> '$', $padding, '', 'g') AS character_name, count(DISTINCT tconst) AS title_count,
    min(startyear) AS first_year, max(startyear) AS last_year
FROM elements JOIN title_basics USING (tconst)
WHERE json_type(element) = 'VARCHAR' AND character_name <> ''
GROUP BY ALL
