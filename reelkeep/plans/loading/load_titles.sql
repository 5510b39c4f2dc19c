-- uses: catalog/loaded_catalog.sql
SELECT *, (SELECT coalesce(string_agg(genre, ',' ORDER BY genre), '') FROM basics_genres WHERE tconst = t.tconst) AS genres
FROM title_basics AS t
