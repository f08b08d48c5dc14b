-- Every line with its trimmed fields `f` and, unless it is well-formed, a `reason`.
WITH contents AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS content,
           string_split(CASE WHEN kind = 'header_chunk' THEN 'key key'
                             WHEN kind = 'sub_chunk' THEN 'key key key money int int'
                             WHEN feed = 'balance'
                                 THEN 'int time time int amount amount int int int'
                             ELSE 'int int time time amount amount int int' END, ' ') AS types
    FROM file_lines
), fields AS (
    SELECT *, list_transform(string_split(content, '|'), lambda x: nullif(trim(x, ' '), '')) AS f
    FROM contents
), cells AS (
    SELECT file_path, line_no, unnest(f) AS cell, unnest(types) AS type
    FROM fields WHERE len(f) = len(types)
), faults AS (
    SELECT file_path, line_no, min(
        CASE WHEN cell IS NULL THEN CASE WHEN type = 'key' THEN 'missing_key' END
             WHEN type = 'time' THEN CASE WHEN ${epoch_seconds:cell} IS NULL THEN 'bad_time' END
             WHEN type IN ('int', 'key') THEN CASE WHEN ${as_integer:cell} IS NULL
                 THEN 'bad_number' END
             WHEN NOT regexp_full_match(cell, '[+-]?[0-9]*\.?[0-9]*')
                  OR NOT regexp_matches(cell, '[0-9]')
                  OR length(ltrim(split_part(cell, '.', 1), '+-')) > if(type = 'money', 22, 20)
                  OR length(split_part(cell, '.', 2)) > if(type = 'money', 8, 4) THEN 'bad_number'
        END) AS fault
    FROM cells GROUP BY ALL
)
SELECT file_path, line_no, feed, kind, shard, line_text, f,
       CASE WHEN trim(content, ' ') = '' THEN 'blank'
            WHEN len(f) != len(types) THEN 'field_count'
            ELSE fault END AS reason
FROM fields LEFT JOIN faults USING (file_path, line_no)
