WITH headers AS (
    SELECT obj_id0, rec_id AS resource_id, credit_profile FROM balance_headers
    WHERE obj_id0 IS NOT NULL AND rec_id IS NOT NULL
), subs AS (
    SELECT obj_id0, rec_id2 AS resource_id, rec_id FROM sub_balances
    WHERE obj_id0 IS NOT NULL AND rec_id2 IS NOT NULL AND rec_id IS NOT NULL
), offenders (problem, obj_id0, resource_id) AS (
    SELECT 'null_header_key', obj_id0, rec_id FROM balance_headers
    WHERE obj_id0 IS NULL OR rec_id IS NULL
    UNION ALL
    SELECT 'null_sub_key', obj_id0, rec_id2 FROM sub_balances
    WHERE obj_id0 IS NULL OR rec_id2 IS NULL OR rec_id IS NULL
    UNION ALL
    SELECT 'repeated_header', obj_id0, resource_id FROM headers
    QUALIFY count(*) OVER (PARTITION BY obj_id0, resource_id) > 1
    UNION ALL
    SELECT 'repeated_sub', obj_id0, resource_id FROM subs
    QUALIFY count(*) OVER (PARTITION BY obj_id0, resource_id, rec_id) > 1
    UNION ALL
    SELECT 'sub_without_header', obj_id0, resource_id
    FROM subs ANTI JOIN headers USING (obj_id0, resource_id)
    UNION ALL
    SELECT 'header_without_sub', obj_id0, resource_id
    FROM headers ANTI JOIN subs USING (obj_id0, resource_id)
    UNION ALL
    SELECT 'unknown_group', obj_id0, resource_id FROM headers
    WHERE obj_id0 NOT IN (SELECT poid_id0 FROM balance_groups)
    UNION ALL
    SELECT 'unknown_profile', obj_id0, resource_id FROM headers
    WHERE credit_profile != 0 AND credit_profile NOT IN (SELECT rec_id FROM credit_profiles)
)
SELECT *, count(*) AS n_rows FROM offenders GROUP BY ALL
