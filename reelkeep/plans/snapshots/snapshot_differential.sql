-- uses: catalog/loaded_catalog.sql
-- uses: people/scheduled_states.sql
SELECT * EXCLUDE (seq) FROM deltas WHERE seq = 4
