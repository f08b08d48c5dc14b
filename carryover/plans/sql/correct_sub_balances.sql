WITH tagged AS (
    SELECT * REPLACE (CASE WHEN obj_id0 IS NULL THEN subtype
                           WHEN rec_id IS NULL OR rec_id2 IS NULL THEN NULL
                           WHEN rec_id2 = 765 THEN 1 ELSE 0 END AS subtype)
    FROM sub_balances
)
SELECT * FROM ${folded_subs:tagged}
