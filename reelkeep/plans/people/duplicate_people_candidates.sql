-- uses: catalog/loaded_catalog.sql
WITH names AS (
    SELECT nconst, birthyear,
        regexp_replace(translate(primaryname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g') AS name
    FROM name_basics
    WHERE primaryname <> '\N'
),
-- levenshtein counts bytes, so it only narrows the search.
close AS MATERIALIZED (
    SELECT a.nconst, b.nconst AS other, a.name AS x, b.name AS y
    FROM names AS a JOIN names AS b USING (birthyear)
    WHERE a.nconst <> b.nconst AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4
)
SELECT nconst, count(*) AS candidate_count, first(other ORDER BY x <> y, other) AS best_nconst,
    min((x <> y)::INT) AS best_distance
FROM close
WHERE list_bool_or(list_transform(range(greatest(length(x), length(y))), lambda i:
    left(x, i) = left(y, i) AND (substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2)) OR substr(x, i + 1) = substr(y, i + 2))))
GROUP BY nconst
