-- The converted balances that the billing table takes.
SELECT * FROM ${converted_balances} ANTI JOIN sub_balances USING (obj_id0, rec_id, rec_id2)
QUALIFY row_number() OVER (PARTITION BY obj_id0, rec_id, rec_id2 ORDER BY shard, accountkey) = 1
