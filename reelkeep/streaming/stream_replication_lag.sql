SELECT to_timestamp((floor(epoch_us(committed_at) / 900e6) - steps_back) * 900) AS window_start, count(*) AS change_count,
    count(*) - count(lag) AS unreceived, count(*) FILTER (lag > 60e6) AS slow_changes, max(lag) AS max_lag_us,
    avg(lag) AS mean_lag_us
FROM (
    SELECT DISTINCT lsn, committed_at, epoch_us(received_at) - epoch_us(committed_at) AS lag, unnest(range(4)) AS steps_back
    FROM person_changes
)
GROUP BY window_start
