WITH counted AS (
    SELECT feed, shard, legacy_key,
           (applytime IS NOT NULL AND ${epoch_seconds:applytime} IS NULL)
           OR (expiretime IS NOT NULL AND ${epoch_seconds:expiretime} IS NULL) AS bad_time,
           (SELECT count(*) FROM ${keyed_owners} o
            WHERE o.feed = r.feed AND o.legacy_key = r.legacy_key) AS owners,
           (SELECT count(*) FROM ${owner_routes} o
            WHERE o.feed = r.feed AND o.legacy_key = r.legacy_key) AS routes,
           (SELECT count(*) FROM resource_map m
            WHERE m.feed = r.feed AND m.legacy_id = r.legacy_id) AS listed,
           (SELECT count(*) FROM ${usable_mappings} m
            WHERE m.feed = r.feed AND m.legacy_id = r.legacy_id) AS usable
    FROM ${staged_records} r
), vetted AS (
    SELECT *, CASE WHEN bad_time THEN 'bad_time' WHEN owners = 0 THEN 'no_owner'
                   WHEN routes = 0 THEN 'no_group' WHEN listed = 0 THEN 'unmapped'
                   WHEN usable = 0 THEN 'filtered' ELSE 'kept' END AS outcome
    FROM counted
)
SELECT feed, shard, outcome, count(*) AS n_records, count(DISTINCT legacy_key) AS n_keys,
       sum(if(outcome = 'kept', routes * usable, 0))::BIGINT AS n_output
FROM vetted GROUP BY feed, shard, outcome
