WITH slots AS (
    SELECT floor(epoch_us(committed_at) / 900e6) AS slot, count(*) AS changes,
        count(*) FILTER (lag IS NULL OR lag > 60e6) AS delayed, max(lag) AS longest
    FROM (SELECT DISTINCT lsn, committed_at, epoch_us(received_at) - epoch_us(committed_at) AS lag FROM person_changes)
    GROUP BY slot
)
SELECT to_timestamp(min(slot) * 900) AS outage_start, to_timestamp((max(slot) + 1) * 900) AS outage_end,
    CAST(sum(changes) AS BIGINT) AS change_count, CAST(sum(delayed) AS BIGINT) AS delayed_changes,
    max(longest) AS max_lag_us
FROM (SELECT *, count(*) FILTER (2 * delayed <= changes) OVER (ORDER BY slot) AS healthy_before FROM slots)
WHERE 2 * delayed > changes
GROUP BY healthy_before
HAVING sum(delayed) >= 3
