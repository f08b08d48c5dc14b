WITH RECURSIVE ties AS MATERIALIZED (
    SELECT poid_id0 AS obj_id0, 'billed to ' || account_obj_id0 AS tie FROM balance_groups
    UNION
    SELECT obj_id0, kind || ' key ' || legacy_key
    FROM ${keyed_owners} JOIN balance_groups ON poid_id0 = obj_id0
), spokes AS MATERIALIZED (
    SELECT obj_id0, min(obj_id0) OVER (PARTITION BY tie) AS hub FROM ties WHERE tie IS NOT NULL
), links (a, b) AS MATERIALIZED (
    SELECT obj_id0, hub FROM spokes UNION SELECT hub, obj_id0 FROM spokes
), reached (origin, obj_id0) AS (
    SELECT poid_id0, poid_id0 FROM balance_groups ANTI JOIN links ON a = poid_id0 AND b < a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = obj_id0 AND b > origin
)
SELECT obj_id0, min(origin) AS unit_id, count(*) OVER (PARTITION BY min(origin)) AS unit_size
FROM reached GROUP BY obj_id0
