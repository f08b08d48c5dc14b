WITH sides AS (
    SELECT feed, obj_id0, rec_id AS resource_id, 'sub_balance' AS other_side FROM ${header_lines}
    UNION ALL
    SELECT feed, obj_id0, rec_id2, 'header' FROM ${sub_lines}
)
SELECT feed, obj_id0, resource_id, min(other_side) AS lacking, count(*) AS n_lines
FROM sides GROUP BY ALL HAVING count(DISTINCT other_side) = 1
