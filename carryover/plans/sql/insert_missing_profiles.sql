WITH wanted AS (
    SELECT DISTINCT credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed
    FROM credit_limits l
    WHERE rec_id2 IN (SELECT entry_id FROM catalog_entries WHERE kind = 'package')
      AND NOT EXISTS (FROM credit_profiles p WHERE ${profile_covers})
)
SELECT *, false AS is_new FROM credit_profiles
UNION ALL
SELECT (SELECT coalesce(max(rec_id), 0) FROM credit_profiles) + row_number() OVER (
           ORDER BY credit_floor NULLS FIRST, credit_limit NULLS FIRST,
                    credit_thresholds NULLS FIRST, credit_thresholds_fixed NULLS FIRST),
       201, *, true
FROM wanted
