-- A table of sub-balances after the corrections of a balance load.
SELECT obj_id0, if(s.rec_id2 = 765, s.rec_id + 999, s.rec_id) AS rec_id,
       if(s.rec_id2 = 765, 764, s.rec_id2) AS rec_id2, current_bal, valid_from,
       if(valid_to = 2114380800, 0, valid_to) AS valid_to,
       if(s.rec_id2 = 765 AND obj_id0 IS NOT NULL, if(s.rec_id IS NULL, NULL, 1),
               subtype) AS subtype
FROM $argument s
