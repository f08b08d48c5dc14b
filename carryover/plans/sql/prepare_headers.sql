SELECT 'balance' AS feed, shard, obj_id0, rec_id2 AS rec_id FROM ${prepare_balances}
UNION
SELECT 'accumulator', shard, obj_id0, rec_id2 FROM ${prepare_accumulators}
