-- Write requests with their status, their items, and the items of the accepted ones.
request_documents AS (
    SELECT *, route = '/name_basics' AS is_single, route = '/name_basics/batch' AS is_batch,
        CASE WHEN json_valid(body) AND NOT regexp_matches(body, $lenient_json) THEN body::JSON END AS doc
    FROM person_requests
),
request_elements AS (
    SELECT request_id, unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INT) AS item_pos
    FROM (
        SELECT request_id, CASE WHEN is_single THEN [doc] ELSE json_extract(doc, '$.items[*]') END AS items
        FROM request_documents
        WHERE (is_single OR is_batch) AND json_type(doc) = 'OBJECT'
    )
),
request_members AS (
    SELECT request_id, item_pos, name, place, json_type(item, '$.' || name) AS kind,
        regexp_replace(json_extract_string(item, '$.' || name), $padding, '', 'g') AS text,
        CASE
            WHEN name = 'nconst' THEN kind = 'VARCHAR' AND length(text) BETWEEN 2 AND 20
            WHEN name = 'primaryName' THEN kind = 'VARCHAR' AND length(text) BETWEEN 1 AND 512
            WHEN coalesce(kind, 'NULL') = 'NULL' THEN true
            WHEN kind = 'VARCHAR' AND NOT regexp_matches(text, $integer) THEN false
            ELSE TRY_CAST(text AS DOUBLE) BETWEEN 0 AND 9999 AND TRY_CAST(text AS DOUBLE) % 1 = 0
        END IS TRUE AS passes
    FROM (
        SELECT *, unnest(['nconst', 'primaryName', 'birthYear', 'deathYear']) AS name, unnest(range(4)) AS place
        FROM request_elements
    )
),
request_items AS (
    SELECT request_id, item_pos,
        max(text) FILTER (passes AND name = 'nconst') AS nconst,
        max(text) FILTER (passes AND name = 'primaryName') AS primaryname,
        (max(text) FILTER (passes AND name = 'birthYear'))::DOUBLE::SMALLINT AS birthyear,
        (max(text) FILTER (passes AND name = 'deathYear'))::DOUBLE::SMALLINT AS deathyear,
        coalesce(string_agg(name, ',' ORDER BY place) FILTER (NOT passes), '') AS bad_fields
    FROM request_members
    GROUP BY request_id, item_pos
),
judged_requests AS (
    SELECT *,
        CASE
            WHEN NOT is_single AND NOT is_batch THEN 'unknown_route'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN is_batch AND (json_type(doc, '$.items') IS DISTINCT FROM 'ARRAY'
                OR json_type(doc, '$.upsert') <> 'BOOLEAN') THEN 'bad_envelope'
            WHEN request_id IN (SELECT request_id FROM request_items WHERE bad_fields <> '') THEN 'bad_item'
            ELSE 'accepted'
        END AS status,
        coalesce(CASE WHEN is_batch THEN (doc ->> '$.upsert') = 'true' ELSE upsert_param END, true) AS is_upsert,
        CAST(CASE WHEN is_batch THEN json_array_length(doc, '$.items') ELSE 1 END AS BIGINT) AS item_count
    FROM request_documents
),
accepted_writes AS (
    SELECT item.*, is_upsert, row_number() OVER (ORDER BY request_id, item_pos) AS write_no
    FROM request_items AS item JOIN judged_requests USING (request_id)
    WHERE status = 'accepted'
),
winning_writes AS (
    SELECT * FROM accepted_writes
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY CASE WHEN is_upsert THEN -write_no ELSE write_no END) = 1
)
