SELECT feed, legacy_key,
       if(EXISTS (FROM ${keyed_owners} o WHERE o.feed = r.feed AND o.legacy_key = r.legacy_key),
          'no_group', 'no_owner') AS reason,
       count(*) AS n_records, max(staged_at) AS last_staged_at
FROM ${staged_records} r ANTI JOIN ${owner_routes} USING (feed, legacy_key)
WHERE legacy_key IS NOT NULL GROUP BY feed, legacy_key
