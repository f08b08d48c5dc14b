WITH matched AS (
    SELECT *, if(agreed, brm_id, brm_res_id) AS rec_id2, ${exact_balance} AS current_bal
    FROM ${with_validity:balance_feed}
    JOIN ${owner_routes} o ON o.feed = 'balance' AND legacy_key = accountkey
    LEFT JOIN ${merged_mappings} m ON m.feed = 'balance' AND legacy_id = acctbalancetype
)
SELECT shard, accountkey, obj_id0,
       row_number() OVER (
           PARTITION BY shard, accountkey, rec_id2
           ORDER BY acctbalanceid NULLS FIRST, valid_from NULLS FIRST, valid_to NULLS FIRST,
                    current_bal NULLS FIRST, obj_id0) AS rec_id,
       rec_id2, current_bal, valid_from, valid_to
FROM matched
