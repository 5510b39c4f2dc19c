-- uses: catalog/loaded_catalog.sql
SELECT tconst, genre, primarytitle FROM basics_genres
