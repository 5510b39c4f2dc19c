-- uses: people/judged_requests.sql
SELECT r.request_id, status, CASE WHEN status = 'accepted' THEN is_upsert END AS is_upsert,
    CASE WHEN status = 'accepted' THEN item_count END AS item_count, nconst
FROM judged_requests AS r
LEFT JOIN request_items AS i ON i.request_id = r.request_id AND is_single AND status = 'accepted'
