-- uses: catalog/loaded_catalog.sql
SELECT *,
    (SELECT coalesce(string_agg(type, ',' ORDER BY type), '') FROM aka_types
        WHERE titleid = a.titleid AND ordering = a.ordering) AS types,
    (SELECT coalesce(string_agg(attribute, ',' ORDER BY attribute), '') FROM aka_attributes
        WHERE titleid = a.titleid AND ordering = a.ordering) AS attributes
FROM akas AS a
