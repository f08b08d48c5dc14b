WITH first_load AS MATERIALIZED ${accepted_sub_lines:balance},
after_first AS MATERIALIZED (
    SELECT * FROM sub_balances UNION ALL SELECT * EXCLUDE (shard) FROM first_load
), stripped AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line_text, '\r$', ''), '",', '') AS bare
    FROM ${parsed_lines} WHERE feed = 'balance' AND kind = 'sub_chunk'
), second_load AS (
    WITH file_lines AS (
        SELECT file_path, line_no, feed, kind, shard,
               CASE WHEN reason IS NULL THEN line_text
                    WHEN len(string_split(bare, '|')) = 7 AND bare LIKE '%|' THEN bare[:-2]
                    ELSE bare END AS line_text
        FROM stripped
    ), sub_balances AS (FROM after_first UNION ALL FROM ${folded_subs:after_first})
    FROM ${accepted_sub_lines:balance}
)
SELECT *, 0 AS loaded_in FROM ${folded_subs:sub_balances}
UNION ALL SELECT *, 1 FROM ${folded_subs:first_load}
UNION ALL SELECT *, 2 FROM ${folded_subs:second_load}
