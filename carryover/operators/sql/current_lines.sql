-- The parsed lines of the current extracts, without titles.
SELECT * FROM ${parsed_lines} SEMI JOIN ${current_copies} USING (feed, shard, kind)
WHERE line_no > 1
