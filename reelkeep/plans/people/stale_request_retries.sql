-- uses: people/judged_requests.sql
WITH upserts AS (
    SELECT request_id, nconst, {'name': primaryname, 'born': birthyear, 'died': deathyear} AS state
    FROM accepted_writes
    WHERE is_upsert
    QUALIFY row_number() OVER (PARTITION BY nconst, request_id ORDER BY item_pos DESC) = 1
),
overwrites AS (
    SELECT *, lag(request_id) OVER in_order AS overwritten_request_id, lag(state) OVER in_order AS lost
    FROM upserts
    WINDOW in_order AS (PARTITION BY nconst ORDER BY request_id)
),
origins AS (
    SELECT request_id,
        min(request_id) OVER (PARTITION BY client_id, route, upsert_param, body) AS original_request_id
    FROM person_requests
    WHERE client_id IS NOT NULL
)
SELECT request_id, nconst, original_request_id, overwritten_request_id,
    lost.name AS primaryname, lost.born AS birthyear, lost.died AS deathyear
FROM overwrites JOIN origins USING (request_id)
WHERE original_request_id < request_id AND lost IS DISTINCT FROM state
    AND original_request_id < coalesce(
        (SELECT o.original_request_id FROM origins o WHERE o.request_id = overwritten_request_id),
        overwritten_request_id
    )
