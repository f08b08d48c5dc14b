-- The sub-balances that one feed's chunks add.
SELECT obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to, 0::BIGINT AS subtype, shard
FROM ${sub_lines} ANTI JOIN sub_balances USING (obj_id0, rec_id, rec_id2)
WHERE feed = '$argument'
QUALIFY row_number() OVER (PARTITION BY obj_id0, rec_id, rec_id2
        ORDER BY shard, file_path, line_no) = 1
