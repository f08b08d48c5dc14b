SELECT *, NULL::INTEGER AS loaded_shard FROM sub_balances
UNION ALL
SELECT * FROM ${accepted_sub_lines:balance} WHERE shard != 2
