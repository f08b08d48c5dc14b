WITH pairs AS (
    SELECT brm_id AS resource_id, shard, ${exact_balance} AS exact, ${rounded_balance} AS rounded
    FROM balance_feed JOIN resource_map ON feed = 'balance' AND legacy_id = acctbalancetype
    WHERE brm_id IS NOT NULL
)
SELECT resource_id, shard, count(*) AS n_records, count(*) - count(rounded) AS n_valueless,
       coalesce(sum(exact), 0) AS exact_total, coalesce(sum(rounded), 0) AS rounded_total,
       rounded_total - exact_total AS rounding_change
FROM pairs GROUP BY resource_id, ROLLUP (shard)
