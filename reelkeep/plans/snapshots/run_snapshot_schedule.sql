-- uses: catalog/loaded_catalog.sql
-- uses: people/scheduled_states.sql
SELECT seq, snapshot_type, taken_at, parent_seq, (SELECT count(*) FROM states WHERE seq = s.seq) AS table_rows,
    (SELECT count(*) FROM deltas WHERE seq = s.seq AND op = 'I') AS inserted,
    (SELECT count(*) FROM deltas WHERE seq = s.seq AND op = 'U') AS updated,
    (SELECT count(*) FROM deltas WHERE seq = s.seq AND op = 'D') AS deleted
FROM slots AS s
