-- uses: backups/manifest_entries.sql
SELECT run.run_id, run.stanza, run.started_at, earlier.run_id AS running_run_id,
    greatest(epoch_us(least(run.finished_at, earlier.finished_at)) - epoch_us(run.started_at), 0) AS overlap_us
FROM good_runs AS run
JOIN good_runs AS earlier
    ON earlier.stanza = run.stanza AND earlier.finished_at > run.started_at
    AND (earlier.started_at, earlier.run_id) < (run.started_at, run.run_id)
QUALIFY row_number() OVER (PARTITION BY run.run_id ORDER BY earlier.finished_at DESC, earlier.run_id DESC) = 1
