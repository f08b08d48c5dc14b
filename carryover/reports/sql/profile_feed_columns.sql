WITH cells AS (
    SELECT 'balance' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM balance_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accumulator', * FROM (SELECT COLUMNS(*)::VARCHAR FROM accumulator_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT feed, column_name, value, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL SELECT 'balance', column_name, NULL, 0 FROM (DESCRIBE balance_feed)
    UNION ALL SELECT 'accumulator', column_name, NULL, 0 FROM (DESCRIBE accumulator_feed)
)
SELECT feed, column_name, sum(n)::BIGINT AS n_rows,
       (sum(n) FILTER (value IS NULL))::BIGINT AS n_null,
       count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM frequencies GROUP BY ALL
