-- Every chunk line with the reason, if any, why it is not loaded when its feed is vetted alone.
WITH keyed AS (
    SELECT file_path, line_no,
           EXISTS (FROM balance_headers t
                   WHERE t.obj_id0 = l.obj_id0 AND t.rec_id = l.rec_id) AS taken,
           row_number() OVER (
               PARTITION BY feed, obj_id0, rec_id ORDER BY shard, file_path, line_no) AS turn
    FROM ${header_lines} l
    UNION ALL
    SELECT file_path, line_no,
           EXISTS (FROM sub_balances t
                   WHERE t.obj_id0 = l.obj_id0 AND t.rec_id = l.rec_id AND t.rec_id2 = l.rec_id2),
           row_number() OVER (
               PARTITION BY feed, obj_id0, rec_id, rec_id2 ORDER BY shard, file_path, line_no)
    FROM ${sub_lines} l
)
SELECT file_path, line_no, feed, kind, shard, line_text,
       CASE WHEN taken THEN 'already_loaded' WHEN turn > 1 THEN 'repeated_key'
           ELSE reason END AS reason
FROM ${parsed_lines} LEFT JOIN keyed USING (file_path, line_no)
WHERE kind IN ('header_chunk', 'sub_chunk')
