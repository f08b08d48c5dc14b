WITH moving AS (
    SELECT obj_id0, rec_id + 999 AS new_rec_id, count(*) AS n_moving,
           coalesce(sum(current_bal), 0) AS moving_total
    FROM sub_balances WHERE rec_id2 = 765 GROUP BY ALL
), staying AS (
    SELECT obj_id0, rec_id AS new_rec_id, count(*) AS n_staying
    FROM sub_balances WHERE rec_id2 = 764 GROUP BY ALL
)
SELECT obj_id0, new_rec_id, n_moving, n_staying, moving_total
FROM moving JOIN staying USING (obj_id0, new_rec_id)
