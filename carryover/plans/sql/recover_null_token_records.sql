WITH split AS (
    SELECT *, string_split(line_text, '|') AS parts FROM file_lines
), repaired AS MATERIALIZED (
    SELECT file_path, line_no, feed, kind, shard, length(split.line_text) AS old_length,
           array_to_string(list_transform(
               parts, lambda x, i: if(x = 'null' AND i > 1 AND i < len(parts), '0', x)),
                       '|') AS line_text
    FROM split
), recovered AS (
    WITH file_lines AS (FROM repaired) FROM ${accumulator_records}
)
SELECT file_path, line_no, ((old_length - length(line_text)) // 3)::INTEGER AS n_replaced,
       subskey, cumulateid, amount, preamount
FROM recovered JOIN repaired USING (file_path, line_no) WHERE n_replaced > 0
