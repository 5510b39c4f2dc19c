-- uses: catalog/loaded_catalog.sql
SELECT * FROM episodes
