WITH timed AS (
    SELECT client_id, route, coalesce(sent_at, received_at) AS moment,
        epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY client_id ORDER BY moment) > 1800e6 AS opens
    FROM person_requests
    WHERE client_id IS NOT NULL
)
SELECT client_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS requests,
    count(*) FILTER (route = '/name_basics/batch') AS batch_requests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY moment) AS session_no FROM timed)
GROUP BY client_id, session_no
