-- uses: catalog/loaded_catalog.sql
SELECT tconst, row_number() OVER (ORDER BY startyear NULLS LAST, primarytitle, tconst) AS row_no,
    startyear, primarytitle, titletype
FROM title_basics
