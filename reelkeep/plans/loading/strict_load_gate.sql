-- uses: catalog/loaded_catalog.sql
SELECT table_name, count(outcome) AS offered, count(*) FILTER (outcome = 'invalid') AS violations,
    min(line_no) FILTER (outcome = 'invalid') AS first_line_no, violations = 0 AS written,
    CASE WHEN written THEN count(*) FILTER (outcome = 'inserted') ELSE 0 END AS rows_written
FROM table_names LEFT JOIN load_outcomes USING (table_name)
GROUP BY table_name
