-- The well-formed lines of the header chunks.
SELECT feed, shard, file_path, line_no,
       try_cast(f[1] AS BIGINT) AS obj_id0, try_cast(f[2] AS BIGINT) AS rec_id
FROM ${parsed_lines} WHERE kind = 'header_chunk' AND reason IS NULL
