-- The profile of each of the `headers` after each of the three rules, given the `profiles`.
SELECT h.obj_id0, h.rec_id, h.credit_profile AS old_profile,
       coalesce(w.credit_profile, old_profile) AS after_package,
       if(after_package = 0 AND h.rec_id::VARCHAR LIKE '1%', 2, after_package) AS after_default,
       if(after_default IS NOT NULL AND h.rec_id = 764, 4, after_default) AS after_forced
FROM headers h
LEFT JOIN ${winning_profiles:profiles} w ON w.obj_id0 = h.obj_id0 AND w.resource_id = h.rec_id
