WITH headers AS (FROM balance_headers), profiles AS (FROM credit_profiles)
SELECT obj_id0, rec_id, old_profile, after_forced AS credit_profile,
       CASE WHEN after_forced IS DISTINCT FROM after_default THEN 'forced'
            WHEN after_default IS DISTINCT FROM after_package THEN 'default'
            WHEN after_package IS DISTINCT FROM old_profile THEN 'package'
            ELSE 'none' END AS changed_by
FROM ${profile_steps}
