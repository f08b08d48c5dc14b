SELECT shard, acctbalancetype, count(*) AS n_rows,
       coalesce(sum(amount0), 0) AS total_amount0, coalesce(sum(amount1), 0) AS total_amount1
FROM (SELECT * FROM balance_feed WHERE shard != 1
      UNION ALL BY NAME
      SELECT * FROM ${balance_records} WHERE shard = 1)
GROUP BY ALL
