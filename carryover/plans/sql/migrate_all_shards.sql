WITH counters AS MATERIALIZED (
    SELECT * FROM ${prepare_accumulators} WHERE rec_id2 IS NOT NULL
), subs_with_balances AS (
    SELECT * FROM sub_balances
    UNION ALL
    SELECT obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to, 0 FROM ${accepted_balances}
), subs_after_fold AS MATERIALIZED ${folded_subs:subs_with_balances},
subs AS (
    SELECT * FROM subs_after_fold
    UNION ALL
    SELECT obj_id0, rec_id, rec_id2, current_bal, valid_from, valid_to, 0
    FROM counters ANTI JOIN subs_after_fold USING (obj_id0, rec_id, rec_id2)
    QUALIFY row_number() OVER (PARTITION BY obj_id0, rec_id, rec_id2 ORDER BY shard, subskey) = 1
), headers_with_balances AS MATERIALIZED (
    SELECT * FROM balance_headers
    UNION ALL
    (SELECT obj_id0, rec_id2, 0 FROM ${converted_balances}
     EXCEPT SELECT obj_id0, rec_id, 0 FROM balance_headers)
), headers_after_fold AS MATERIALIZED ${folded_headers:headers_with_balances},
headers AS (
    SELECT * FROM headers_after_fold
    UNION ALL
    (SELECT obj_id0, rec_id2, 0 FROM counters EXCEPT SELECT obj_id0, rec_id, 0
            FROM headers_after_fold)
), profiles AS ${insert_missing_profiles},
lowest AS (
    SELECT obj_id0, rec_id AS rec_id2, min(after_forced) AS credit_profile
    FROM ${profile_steps} GROUP BY ALL
)
SELECT * FROM ${negated_counters:subs} LEFT JOIN lowest USING (obj_id0, rec_id2)
