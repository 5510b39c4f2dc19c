-- uses: catalog/loaded_catalog.sql
-- uses: people/judged_requests.sql
SELECT nconst, primaryname, birthyear, deathyear, request_id AS last_request_id
FROM (SELECT * FROM winning_writes UNION ALL BY NAME SELECT * FROM name_basics)
QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY CASE is_upsert WHEN true THEN 1 WHEN false THEN 3 ELSE 2 END) = 1
