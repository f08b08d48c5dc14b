SELECT feed, legacy_id, count(*) AS n_records, count(DISTINCT legacy_key) AS n_keys,
       coalesce(sum(amount), 0) AS total_amount,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM ${staged_records} ANTI JOIN (FROM resource_map WHERE brm_id IS NOT NULL)
    USING (feed, legacy_id)
WHERE legacy_id IS NOT NULL GROUP BY ALL
