SELECT obj_id0, rec_id2 AS rec_id, 0::BIGINT AS credit_profile, count(*) AS n_subs
FROM sub_balances s
WHERE rec_id2 IS NOT NULL AND obj_id0 IN (SELECT poid_id0 FROM balance_groups)
  AND NOT EXISTS (FROM balance_headers h WHERE h.obj_id0 = s.obj_id0 AND h.rec_id = s.rec_id2)
GROUP BY obj_id0, rec_id2
