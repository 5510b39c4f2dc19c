-- uses: people/judged_requests.sql
SELECT item.*, status = 'accepted' AS request_accepted
FROM request_items AS item JOIN judged_requests USING (request_id)
