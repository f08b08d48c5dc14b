SELECT 'header_chunk' AS kind, rec_id AS resource_id, count(*) AS n_lines,
       count(DISTINCT obj_id0) FILTER (taken IS NULL) AS n_loaded, n_lines - n_loaded AS n_refused
FROM ${header_lines}
LEFT JOIN (SELECT DISTINCT obj_id0, rec_id, true AS taken FROM balance_headers)
    USING (obj_id0, rec_id)
GROUP BY rec_id
UNION ALL
SELECT 'sub_chunk', rec_id2, count(*) AS n_lines,
       count(DISTINCT (obj_id0, rec_id)) FILTER (taken IS NULL) AS n_loaded, n_lines - n_loaded
FROM ${sub_lines}
LEFT JOIN (SELECT DISTINCT obj_id0, rec_id, rec_id2, true AS taken FROM sub_balances)
USING (obj_id0, rec_id, rec_id2)
GROUP BY rec_id2
