-- The well-formed lines of the sub-balance chunks.
SELECT feed, shard, file_path, line_no,
       try_cast(f[1] AS BIGINT) AS obj_id0, try_cast(f[2] AS BIGINT) AS rec_id,
       try_cast(f[3] AS BIGINT) AS rec_id2, try_cast(f[4] AS DECIMAL(30, 8)) AS current_bal,
       try_cast(f[5] AS BIGINT) AS valid_from, try_cast(f[6] AS BIGINT) AS valid_to
FROM ${parsed_lines} WHERE kind = 'sub_chunk' AND reason IS NULL
