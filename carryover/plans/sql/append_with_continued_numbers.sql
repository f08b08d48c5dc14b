WITH kept AS (
    SELECT * FROM ${sub_lines} WHERE feed = 'accumulator'
    QUALIFY row_number() OVER (
        PARTITION BY obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to
        ORDER BY shard, file_path, line_no) = 1
)
SELECT obj_id0,
       (SELECT coalesce(max(s.rec_id), 0) FROM sub_balances s
        WHERE s.obj_id0 = k.obj_id0 AND s.rec_id2 = k.rec_id2)
       + row_number() OVER (PARTITION BY obj_id0, rec_id2
               ORDER BY shard, file_path, line_no) AS rec_id,
       rec_id2, current_bal, valid_from, valid_to, k.rec_id AS file_rec_id
FROM kept k
