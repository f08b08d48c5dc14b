SELECT file_path, feed, kind, shard, (feed, shard, kind) IN ${current_copies} AS is_current,
       count(*) FILTER (line_no > 1) AS n_records,
       count(*) FILTER (line_no > 1 AND reason = 'blank') AS n_blank,
       count(*) FILTER (line_no > 1 AND reason IS NULL) AS n_accepted,
       count(*) FILTER (line_no > 1 AND reason != 'blank') AS n_rejected
FROM ${parsed_lines} WHERE kind IN ('extract', 'valid_extract')
GROUP BY file_path, feed, kind, shard
