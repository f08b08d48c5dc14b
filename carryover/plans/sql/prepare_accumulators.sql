WITH records AS MATERIALIZED ${accumulator_records}
SELECT shard, subskey, obj_id0,
       row_number() OVER (
           PARTITION BY shard, subskey, brm_id
           ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST, amount NULLS FIRST,
           obj_id0) AS rec_id,
       brm_id AS rec_id2, amount::DECIMAL(30, 8) AS current_bal, valid_from, valid_to
FROM ${with_validity:records}
JOIN ${owner_routes} o ON o.feed = 'accumulator' AND legacy_key = subskey
JOIN ${usable_mappings} m ON m.feed = 'accumulator' AND legacy_id = cumulateid
