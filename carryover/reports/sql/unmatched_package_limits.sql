SELECT DISTINCT rec_id2 AS package_id, rec_id AS resource_id,
       credit_floor, credit_limit, credit_thresholds, credit_thresholds_fixed,
       EXISTS (FROM credit_profiles p WHERE ${profile_covers}) AS looks_covered,
       (SELECT count(DISTINCT account_obj_id0)
        FROM purchases
        JOIN catalog_entries deal ON deal.kind = 'deal' AND deal.entry_id = deal_obj_id0
        JOIN catalog_entries package ON package.kind = 'package'
            AND package.entry_name = deal.entry_name
        WHERE status = 1 AND package.entry_id = l.rec_id2) AS n_accounts
FROM credit_limits l
WHERE rec_id2 IN (SELECT entry_id FROM catalog_entries WHERE kind = 'package')
  AND NOT EXISTS (FROM credit_profiles p WHERE ${profile_matches})
