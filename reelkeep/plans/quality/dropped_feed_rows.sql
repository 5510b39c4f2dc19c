-- uses: catalog/loaded_catalog.sql
SELECT table_name, line_no, element_pos, outcome, CASE WHEN outcome = 'duplicate' THEN kept_line_no END AS kept_line_no
FROM load_outcomes
WHERE outcome <> 'inserted'
