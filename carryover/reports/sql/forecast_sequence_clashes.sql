WITH prepared AS (
    SELECT ('balance', shard, accountkey) AS source, obj_id0, rec_id2 FROM ${prepare_balances}
    UNION ALL
    SELECT ('accumulator', shard, subskey), obj_id0, rec_id2 FROM ${prepare_accumulators}
), pairs AS (
    SELECT obj_id0, rec_id2 AS resource_id, count(DISTINCT source) AS n_sources,
           count(*) AS n_incoming,
           (SELECT count(*) FROM sub_balances s
            WHERE s.obj_id0 = p.obj_id0 AND s.rec_id2 = p.rec_id2) AS n_existing
    FROM prepared p WHERE rec_id2 IS NOT NULL GROUP BY obj_id0, rec_id2
)
SELECT * FROM pairs WHERE n_sources > 1 OR n_existing > 0
