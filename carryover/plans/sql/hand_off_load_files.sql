-- Holds while no shard needs a second file of a kind.
WITH lines AS (
    SELECT 'balance' AS feed, 'sub_chunk' AS kind, shard, current_bal FROM ${prepare_balances}
    UNION ALL
    SELECT 'accumulator', 'sub_chunk', shard, current_bal FROM ${prepare_accumulators}
    UNION ALL
    SELECT feed, 'header_chunk', shard, NULL FROM ${prepare_headers}
)
SELECT feed,
       if(kind = 'sub_chunk', 'bal_grp_sub_bals', 'bal_grp_bals') || shard || '_00.dat' AS file_name,
       kind, shard, count(*) AS n_lines, coalesce(sum(current_bal), 0) AS total_bal
FROM lines GROUP BY feed, kind, shard
