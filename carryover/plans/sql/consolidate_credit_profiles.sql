SELECT obj_id0, rec_id, credit_profile AS old_profile,
       coalesce((SELECT min(twin.rec_id)
                 FROM credit_profiles own JOIN credit_profiles twin
                   ON own.obj_id0 IS NOT DISTINCT FROM twin.obj_id0
                  AND own.credit_floor IS NOT DISTINCT FROM twin.credit_floor
                  AND own.credit_limit IS NOT DISTINCT FROM twin.credit_limit
                  AND own.credit_thresholds IS NOT DISTINCT FROM twin.credit_thresholds
                  AND own.credit_thresholds_fixed IS NOT DISTINCT FROM twin.credit_thresholds_fixed
                 WHERE own.rec_id = h.credit_profile), h.credit_profile) AS credit_profile
FROM balance_headers h
