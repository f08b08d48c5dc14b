SELECT obj_id0, brm_id AS rec_id, 0::BIGINT AS credit_profile
FROM ${staged_records}
JOIN ${owner_routes} USING (feed, legacy_key)
JOIN ${usable_mappings} USING (feed, legacy_id)
WHERE feed = 'accumulator' AND brm_id IS NOT NULL
EXCEPT
SELECT obj_id0, rec_id, 0 FROM balance_headers
