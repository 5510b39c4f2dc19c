-- uses: people/judged_requests.sql
SELECT to_timestamp(floor(epoch_us(coalesce(sent_at, received_at)) / 3600e6) * 3600) AS hour_start, route,
    count(*) AS requests, count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status <> 'accepted') AS rejected,
    CAST(coalesce(sum(item_count) FILTER (status = 'accepted'), 0) AS BIGINT) AS item_count,
    CAST(coalesce(sum(item_count) FILTER (status = 'accepted' AND is_upsert), 0) AS BIGINT) AS upsert_items,
    count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 600e6) AS late_requests
FROM judged_requests
GROUP BY hour_start, route
