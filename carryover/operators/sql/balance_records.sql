-- The well-formed records of the current balance extracts, unscaled.
SELECT shard, try_cast(f[1] AS BIGINT) AS acctbalanceid, f[2] AS applytime, f[3] AS expiretime,
       try_cast(f[4] AS BIGINT) AS accountkey,
       try_cast(f[5] AS DECIMAL(24, 4)) AS amount0, try_cast(f[6] AS DECIMAL(24, 4)) AS amount1,
       try_cast(f[7] AS BIGINT) AS acctbalancetype, try_cast(f[8] AS BIGINT) AS homecbp,
       if(f[9] = '010000000000000', 1, try_cast(f[9] AS BIGINT)) AS interflagset,
       CASE WHEN f[9] IN ('010000000000000', '000000000000000') THEN 0::BIGINT END AS brm_res_id
FROM ${current_lines} WHERE feed = 'balance' AND reason IS NULL
