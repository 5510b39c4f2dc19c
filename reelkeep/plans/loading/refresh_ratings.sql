-- uses: catalog/loaded_catalog.sql
WITH halves AS (
    SELECT tconst, arg_min(rating, line_no) FILTER (NOT later) AS old, arg_max(rating, line_no) FILTER (later) AS new
    FROM (
        SELECT *, {'score': averagerating::DECIMAL(3, 1), 'votes': numvotes::INT} AS rating,
            2 * line_no > (SELECT min(line_no) + max(line_no) FROM rating_feed) AS later
        FROM ratings_offered WHERE NOT orphaned AND NOT invalid
    )
    GROUP BY tconst
)
SELECT tconst, coalesce(new, old).score AS averagerating, coalesce(new, old).votes AS numvotes,
    old.score AS old_rating, old.votes AS old_votes,
    CASE WHEN new IS NULL THEN 'untouched' WHEN old IS NULL THEN 'inserted'
        WHEN old = new THEN 'unchanged' ELSE 'updated' END AS effect
FROM halves
