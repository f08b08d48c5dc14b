-- Both staged feeds under common column names.
SELECT 'balance' AS feed, shard, accountkey AS legacy_key, acctbalancetype AS legacy_id,
       ${counted_amount} AS amount, applytime, expiretime, brm_res_id, staged_at
FROM balance_feed
UNION ALL
SELECT 'accumulator', shard, subskey, cumulateid, amount, applytime, expiretime, brm_res_id,
       staged_at
FROM accumulator_feed
