-- The owners with the feed that they serve and their access code as an integer.
SELECT CASE kind WHEN 'account' THEN 'balance' WHEN 'service' THEN 'accumulator' END AS feed,
       kind, access_code, ${as_integer:access_code} AS legacy_key, bal_grp_obj_id0 AS obj_id0
FROM balance_owners
