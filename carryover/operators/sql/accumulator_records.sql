-- The well-formed records of the current accumulator extracts.
SELECT file_path, line_no, shard,
       try_cast(f[1] AS BIGINT) AS subskey, try_cast(f[2] AS BIGINT) AS cumulateid,
       f[3] AS applytime, f[4] AS expiretime,
       try_cast(f[5] AS DECIMAL(24, 4)) AS amount, try_cast(f[6] AS DECIMAL(24, 4)) AS preamount,
       if(f[7] = '010000000000000', 1, try_cast(f[7] AS BIGINT)) AS interflagset,
       try_cast(f[8] AS BIGINT) AS homecpb
FROM ${current_lines} WHERE feed = 'accumulator' AND reason IS NULL
