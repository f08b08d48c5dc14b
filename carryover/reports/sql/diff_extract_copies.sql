WITH twofold AS (
    SELECT feed, shard FROM file_lines WHERE kind = 'extract'
    INTERSECT
    SELECT feed, shard FROM file_lines WHERE kind = 'valid_extract'
)
SELECT feed, shard, regexp_replace(line_text, '\r$', '') AS content,
       count(*) FILTER (kind = 'extract') AS n_raw,
       count(*) FILTER (kind = 'valid_extract') AS n_valid
FROM file_lines JOIN twofold USING (feed, shard)
WHERE line_no > 1 GROUP BY ALL HAVING n_raw != n_valid
