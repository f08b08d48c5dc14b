-- The sub-balances after one feed's chunks are appended.
SELECT * FROM sub_balances
UNION ALL
SELECT * EXCLUDE (shard) FROM ${accepted_sub_lines:$argument}
