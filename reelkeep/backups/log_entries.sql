-- The valid stored entries and the valid posts of the backup log, as typed rows.
log_members AS (
    SELECT origin, source_id, received_at, name, json_type(doc, '$.' || name) AS kind,
        json_extract_string(doc, '$.' || name) AS text, regexp_replace(text, $padding, '', 'g') AS trimmed,
        CASE
            WHEN name = 'id' THEN origin = 'post' OR kind = 'VARCHAR'
            WHEN name IN ('node', 'stanza', 'dbname', 'type') THEN kind = 'VARCHAR'
            WHEN name = 'when' THEN kind IS NULL
                OR (regexp_matches(text, $time_text) AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL)
            WHEN coalesce(kind, 'NULL') = 'NULL' THEN true
            WHEN name = 'duration_sec' THEN regexp_matches(trimmed, $decimal)
            WHEN name IN ('repo_size_bytes', 'db_backup_bytes') THEN TRY_CAST(trimmed AS BIGINT) IS NOT NULL
                AND (regexp_matches(trimmed, $integer) OR (kind = 'DOUBLE' AND TRY_CAST(text AS DOUBLE) % 1 = 0))
            ELSE kind = 'VARCHAR'
        END IS TRUE AS passes
    FROM (
        SELECT *,
            CASE WHEN json_valid(body) AND NOT regexp_matches(body, $lenient_json) THEN body::JSON END AS doc,
            unnest(['id', 'when', 'node', 'stanza', 'dbname', 'type', 'label', 'repo_size_bytes',
                'db_backup_bytes', 'duration_sec', 'wal_start', 'wal_stop', 'notes']) AS name
        FROM (
            SELECT 'post' AS origin, post_id AS source_id, received_at, body FROM backup_posts
            UNION ALL SELECT 'stored', entry_no, NULL, entry FROM backup_log
        )
    )
),
log_records AS (
    SELECT origin, source_id,
        coalesce(TRY_CAST(regexp_replace(m['when'], '(:\d\d:\d\d(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ), received_at) AS logged_at,
        m['node'] AS node, m['stanza'] AS stanza, m['dbname'] AS dbname, m['type'] AS backup_type,
        m['label'] AS label, TRY_CAST(n['repo_size_bytes'] AS BIGINT) AS repo_size_bytes,
        TRY_CAST(n['db_backup_bytes'] AS BIGINT) AS db_backup_bytes,
        TRY_CAST(n['duration_sec'] AS DOUBLE) AS duration_sec,
        m['wal_start'] AS wal_start, m['wal_stop'] AS wal_stop, m['notes'] AS notes,
        CASE WHEN origin = 'stored' THEN m['id']
            ELSE (epoch_us(logged_at) // 1000000) || ':' || coalesce(nullif(label, ''), backup_type) END AS log_id
    FROM (
        SELECT origin, source_id, received_at, map_from_entries(list((name, text))) AS m,
            map_from_entries(list((name, trimmed))) AS n
        FROM log_members
        GROUP BY origin, source_id, received_at
        HAVING bool_and(passes)
    )
),
valid_posts AS (
    SELECT source_id AS post_id, log_id, * EXCLUDE (origin, source_id, log_id) FROM log_records WHERE origin = 'post'
),
valid_entries AS (
    SELECT source_id AS entry_no, log_id, * EXCLUDE (origin, source_id, log_id) FROM log_records WHERE origin = 'stored'
)
