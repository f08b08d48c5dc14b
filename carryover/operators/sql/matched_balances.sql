-- One row for each match of a table's unscaled balance records with a group and a resource.
SELECT shard, acctbalanceid, acctbalancetype, accountkey, obj_id0, brm_id AS rec_id2,
       ${rounded_balance} AS current_bal, valid_from, valid_to
FROM ${with_validity:$argument}
JOIN ${owner_routes} o ON o.feed = 'balance' AND legacy_key = accountkey
JOIN ${usable_mappings} m ON m.feed = 'balance' AND legacy_id = acctbalancetype
