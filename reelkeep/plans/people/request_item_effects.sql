-- uses: catalog/loaded_catalog.sql
-- uses: people/judged_requests.sql
WITH events AS (
    SELECT *, {'name': primaryname, 'born': birthyear, 'died': deathyear} AS state,
        is_upsert OR row_number() OVER (PARTITION BY nconst ORDER BY write_no) = 1 AS is_stored
    FROM (SELECT * FROM accepted_writes UNION ALL BY NAME SELECT *, 0 AS write_no FROM name_basics)
),
replayed AS (
    SELECT *, lag(CASE WHEN is_stored THEN state END IGNORE NULLS) OVER (PARTITION BY nconst ORDER BY write_no) AS previous
    FROM events
)
SELECT request_id, item_pos, nconst,
    CASE WHEN previous IS NULL THEN 'inserted' WHEN NOT is_upsert THEN 'ignored'
        WHEN previous IS NOT DISTINCT FROM state THEN 'unchanged' ELSE 'updated' END AS effect,
    previous.name AS previous_name
FROM replayed
WHERE write_no > 0
