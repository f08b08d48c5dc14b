-- The kind of extract that counts for each feed and shard.
SELECT feed, shard, if(bool_or(kind = 'valid_extract'), 'valid_extract', 'extract') AS kind
FROM file_lines GROUP BY feed, shard
