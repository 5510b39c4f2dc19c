-- uses: catalog/loaded_catalog.sql
WITH markets AS (SELECT tconst, primarytitle, unnest(['US', 'DE', 'JP']) AS market FROM title_basics),
choices AS (
    SELECT tconst, market, title AS display_title, CASE WHEN region = market THEN 'regional' ELSE 'original' END AS origin,
        ordering,
        CASE WHEN region IS DISTINCT FROM market THEN 3
            WHEN EXISTS (FROM aka_types WHERE titleid = a.titleid AND ordering = a.ordering AND type = 'display') THEN 1
            ELSE 2 END AS preference
    FROM markets JOIN akas AS a ON titleid = tconst
    WHERE title <> '\N' AND (region = market OR isoriginaltitle)
    UNION ALL SELECT tconst, market, primarytitle, 'primary', NULL, 4 FROM markets
)
SELECT * EXCLUDE (preference) FROM choices
QUALIFY row_number() OVER (PARTITION BY tconst, market ORDER BY preference, ordering) = 1
