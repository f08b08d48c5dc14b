SELECT * REPLACE (if(obj_id0 IS NULL OR rec_id2 IS NULL, s.rec_id, row_number() OVER (
           PARTITION BY obj_id0, rec_id2
           ORDER BY s.rec_id NULLS LAST, valid_from NULLS LAST, valid_to NULLS LAST,
                    current_bal NULLS LAST, subtype NULLS LAST)) AS rec_id),
       s.rec_id AS old_rec_id
FROM sub_balances s
