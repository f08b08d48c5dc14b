WITH cells (obj_id0, rec_id, rec_id2, column_name, old_value, new_value) AS (
    SELECT obj_id0, rec_id, rec_id2, 'current_bal', current_bal, -current_bal
    FROM sub_balances WHERE rec_id2 > 20000000 AND current_bal > 0
    UNION ALL
    SELECT obj_id0, rec_id, rec_id2, 'valid_to', valid_to, 0 FROM sub_balances
    WHERE valid_to = 2114380800
    UNION ALL
    SELECT obj_id0, rec_id, rec_id2, 'subtype', subtype,
           CASE WHEN rec_id IS NULL OR rec_id2 IS NULL THEN NULL WHEN rec_id2 = 765 THEN 1
               ELSE 0 END
    FROM sub_balances WHERE obj_id0 IS NOT NULL
    UNION ALL
    SELECT obj_id0, rec_id, rec_id2, 'rec_id', rec_id, rec_id + 999 FROM sub_balances
    WHERE rec_id2 = 765
    UNION ALL
    SELECT obj_id0, rec_id, rec_id2, 'rec_id2', 765, 764 FROM sub_balances WHERE rec_id2 = 765
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
