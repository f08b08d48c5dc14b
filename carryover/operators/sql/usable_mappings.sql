-- The mappings that the conversion follows.
SELECT feed, legacy_id, brm_id, rounding
FROM resource_map JOIN catalog_entries ON kind = 'resource' AND entry_id = brm_id
WHERE feed = 'balance'
UNION ALL
SELECT feed, legacy_id, brm_id, rounding
FROM resource_map WHERE feed = 'accumulator' AND (map_type IS NULL OR map_type = 'Master')
