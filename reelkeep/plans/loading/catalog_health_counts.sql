-- uses: catalog/loaded_catalog.sql
SELECT (SELECT count(*) FROM title_basics) AS cnt_title_basics, (SELECT count(*) FROM ratings) AS cnt_ratings,
    (SELECT count(*) FROM basics_genres) AS cnt_basics_genres
