WITH checked (table_name, assumption, holds) AS (
    SELECT 'file_lines',
           unnest(['known_feed', 'known_kind', 'known_shard', 'has_text', 'unique_key']),
           unnest([feed IN ('balance', 'accumulator'),
                   kind IN ('extract', 'valid_extract', 'header_chunk', 'sub_chunk'),
                   shard BETWEEN 1 AND 4,
                   line_text IS NOT NULL,
                   count(file_path || line_no) OVER (PARTITION BY file_path, line_no) = 1])
    FROM file_lines
    UNION ALL
    SELECT feed || '_feed', unnest(['known_shard', 'has_staging_time']),
           unnest([shard BETWEEN 1 AND 4, staged_at IS NOT NULL])
    FROM ${staged_records}
    UNION ALL
    SELECT 'balance_owners', 'known_kind', kind IN ('account', 'service') FROM balance_owners
    UNION ALL
    SELECT 'resource_map', 'known_feed', feed IN ('balance', 'accumulator') FROM resource_map
    UNION ALL
    SELECT 'balance_groups', 'unique_key', count(poid_id0) OVER (PARTITION BY poid_id0) = 1
    FROM balance_groups
    UNION ALL
    SELECT 'credit_profiles', 'unique_key', count(rec_id) OVER (PARTITION BY rec_id) = 1
    FROM credit_profiles
)
SELECT table_name, assumption, count(*) AS n_rows,
       count(*) FILTER (holds IS NOT TRUE) AS n_offending
FROM checked GROUP BY ALL
