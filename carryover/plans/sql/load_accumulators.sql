WITH headers AS ${extended_headers:accumulator}, profiles AS ${insert_missing_profiles}
SELECT obj_id0, rec_id, after_forced AS credit_profile FROM ${profile_steps}
