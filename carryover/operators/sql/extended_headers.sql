-- The headers after one feed's chunks are appended.
SELECT * FROM balance_headers
UNION ALL
SELECT DISTINCT obj_id0, rec_id, 0
FROM ${header_lines} ANTI JOIN balance_headers USING (obj_id0, rec_id)
WHERE feed = '$argument'
