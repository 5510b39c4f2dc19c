-- uses: catalog/loaded_catalog.sql
SELECT * FROM principals WHERE nconst = 'nm99999700'
