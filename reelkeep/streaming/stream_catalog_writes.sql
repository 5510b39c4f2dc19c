-- uses: catalog/loaded_catalog.sql
-- uses: people/judged_requests.sql
WITH later_lines AS (
    SELECT line_no, delivered_at, coalesce(tconst, '') AS tconst, coalesce(nconst, '') AS nconst,
        nullif(nullif(regexp_replace(COLUMNS(['ordering', 'category', 'job']), $padding, '', 'g'), ''), '\N')
    FROM feed_updates
    WHERE feed_name = 'principal_feed'
),
requested AS (
    SELECT nconst, min(r.received_at) AS since
    FROM accepted_writes JOIN person_requests AS r USING (request_id)
    GROUP BY nconst
),
credits AS (
    SELECT tconst, TRY_CAST(regexp_extract(ordering, $integer) AS INT) AS place, nconst,
        coalesce(category, '\N') AS category, delivered_at, line_no
    FROM later_lines LEFT JOIN requested USING (nconst)
    WHERE tconst IN (SELECT tconst FROM title_basics)
        AND (nconst IN (SELECT nconst FROM name_basics) OR since <= delivered_at)
        AND place IS NOT NULL AND (length(category) > 64 OR length(job) > 512) IS NOT TRUE
    UNION ALL SELECT tconst, ordering, nconst, category, NULL, NULL FROM principals
)
SELECT tconst, place AS ordering, credits.nconst, category, delivered_at,
    CASE WHEN written.is_upsert OR loaded.nconst IS NULL THEN written.primaryname ELSE loaded.primaryname END AS primaryname
FROM credits
LEFT JOIN name_basics AS loaded ON loaded.nconst = credits.nconst
LEFT JOIN winning_writes AS written ON written.nconst = credits.nconst
QUALIFY row_number() OVER (PARTITION BY tconst, place ORDER BY delivered_at NULLS FIRST, line_no) = 1
