-- The best of a table's profiles for each live group and resource.
SELECT obj_id0, l.rec_id AS resource_id, p.rec_id AS credit_profile, l.credit_floor,
       count(DISTINCT p.rec_id) OVER (PARTITION BY d.obj_id0, l.rec_id) AS n_profiles
FROM ${active_group_deals} d
JOIN catalog_entries package ON package.kind = 'package' AND package.entry_name = deal_name
JOIN credit_limits l ON l.rec_id2 = package.entry_id AND l.rec_id IS NOT NULL
JOIN (SELECT * EXCLUDE (obj_id0) FROM $argument) p ON ${profile_matches}
QUALIFY row_number() OVER (
    PARTITION BY d.obj_id0, l.rec_id ORDER BY l.credit_floor DESC NULLS FIRST, p.rec_id) = 1
