WITH latest AS MATERIALIZED (
    SELECT * FROM ${sub_lines} WHERE feed = 'balance'
    QUALIFY row_number() OVER (
        PARTITION BY obj_id0, rec_id, rec_id2 ORDER BY shard DESC, file_path DESC, line_no DESC) = 1
)
SELECT *, 'unchanged' AS outcome FROM sub_balances ANTI JOIN latest USING (obj_id0, rec_id, rec_id2)
UNION ALL
SELECT obj_id0, rec_id, rec_id2, l.current_bal, l.valid_from, l.valid_to, subtype,
       if(l.current_bal IS DISTINCT FROM s.current_bal OR l.valid_from IS DISTINCT FROM s.valid_from
          OR l.valid_to IS DISTINCT FROM s.valid_to, 'updated', 'unchanged')
FROM sub_balances s JOIN latest l USING (obj_id0, rec_id, rec_id2)
UNION ALL
SELECT obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to, 0, 'inserted'
FROM latest ANTI JOIN sub_balances USING (obj_id0, rec_id, rec_id2)
