SELECT file_path, feed, kind, shard, count(*) AS records,
       count(*) FILTER (reason IS NULL) AS loaded,
       count(*) FILTER (reason != 'blank') AS failed,
       records - loaded - failed AS skipped,
       failed > if(feed = 'balance', 2000000, 1000000) AS over_budget
FROM ${vetted_chunk_lines} GROUP BY file_path, feed, kind, shard
