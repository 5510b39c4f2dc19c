-- uses: catalog/loaded_catalog.sql
SELECT table_name, count(outcome) AS offered, count(*) FILTER (outcome = 'orphaned') AS orphaned,
    count(*) FILTER (outcome = 'invalid') AS invalid, count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'inserted') AS inserted
FROM table_names LEFT JOIN load_outcomes USING (table_name)
GROUP BY table_name
