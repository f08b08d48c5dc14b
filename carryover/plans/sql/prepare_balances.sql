SELECT shard, accountkey, obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to
FROM ${converted_balances}
