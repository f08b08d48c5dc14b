SELECT feed, shard, legacy_key AS owner_key, legacy_id,
       if(agreed, brm_id, brm_res_id) AS brm_res_id,
       CASE agreed WHEN true THEN 'mapped' WHEN false THEN 'ambiguous'
           ELSE 'unmapped' END AS outcome
FROM ${staged_records} LEFT JOIN ${merged_mappings} USING (feed, legacy_id)
