-- The good runs, with their own manifest entry and the sizes in it.
good_runs AS (
    SELECT *, lower(backup_type) AS kind FROM backup_runs
    WHERE exit_code = 0 AND stanza IS NOT NULL AND regexp_matches(backup_type, '^[A-Za-z]+$')
        AND lower(backup_type) IN ('full', 'diff', 'incr')
),
run_entries AS (
    SELECT *,
        CASE WHEN json_valid(manifest) AND NOT regexp_matches(manifest, $lenient_json) THEN manifest::JSON END AS doc,
        CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[0]') ELSE doc END AS root,
        CASE WHEN json_array_length(root, '$.backup[0].backup') > 0
            THEN json_extract(root, '$.backup[0].backup[#-1]')
            ELSE json_extract(root, '$.backup[*].backup[*]')[-1] END AS entry
    FROM good_runs
),
run_texts AS (
    SELECT * EXCLUDE (doc, root),
        list_transform(
            ['$.label', '$.timestamp.stop', '$.wal.start', '$.wal.stop', '$.repo1.backup-set-size', '$.database-backup-size'],
            lambda path: CASE WHEN json_type(entry, path) = 'VARCHAR' THEN json_extract_string(entry, path) END
        ) AS texts
    FROM run_entries
),
run_sizes AS (
    SELECT *,
        list_transform(
            list_transform(texts[5:6], lambda size: regexp_extract(
                size, '^[\pZ\t-\r]*([0-9]+\.?[0-9]*|\.[0-9]+)[\pZ\t-\r]*([KMGTkmgt]?[Bb])[\pZ\t-\r]*$', ['amount', 'unit'])),
            lambda size: TRY_CAST(size.amount AS DECIMAL(28, 8))
                * (1::BIGINT << (10 * (list_position(['B', 'KB', 'MB', 'GB', 'TB'], upper(size.unit)) - 1)))
        ) AS exact_sizes
    FROM run_texts
),
described_runs AS (
    SELECT *, texts[1] AS label, texts[2] AS stop, texts[3] AS wal_start, texts[4] AS wal_stop,
        sizes[1] AS repo_size_bytes, sizes[2] AS db_backup_bytes
    FROM (
        SELECT *, list_transform(exact_sizes, lambda size:
            TRY_CAST(CASE WHEN size % 2 = 0.5 THEN floor(size) ELSE round(size) END AS BIGINT)) AS sizes
        FROM run_sizes
    )
)
