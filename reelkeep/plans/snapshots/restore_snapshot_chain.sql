-- uses: catalog/loaded_catalog.sql
-- uses: people/scheduled_states.sql
SELECT * EXCLUDE (seq), (SELECT max(list_position([1, 4, 5, 6], seq)) FROM deltas WHERE nconst = s.nconst) AS source_link
FROM states AS s
WHERE seq = 6
