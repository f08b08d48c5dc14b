-- A table of headers without resource 765.
SELECT * REPLACE (if(h.rec_id = 765, 764, h.rec_id) AS rec_id)
FROM $argument h
WHERE h.rec_id IS DISTINCT FROM 765
   OR h.obj_id0 IS NOT NULL
       AND NOT EXISTS (FROM $argument o WHERE o.obj_id0 = h.obj_id0 AND o.rec_id = 764)
