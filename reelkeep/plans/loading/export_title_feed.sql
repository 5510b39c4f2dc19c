-- uses: catalog/loaded_catalog.sql
SELECT tconst,
    array_to_string(list_transform(
        [tconst, titletype, primarytitle, originaltitle, isadult::INT::TEXT, startyear::TEXT, endyear::TEXT,
            runtimeminutes::TEXT, genres],
        lambda field: CASE WHEN regexp_matches(field, '["\t\r\n]')
            THEN '"' || replace(field, '"', '""') || '"' ELSE coalesce(field, '\N') END
    ), chr(9)) AS feed_line
FROM title_basics
LEFT JOIN (SELECT tconst, string_agg(genre, ',' ORDER BY genre) AS genres FROM basics_genres GROUP BY tconst) USING (tconst)
