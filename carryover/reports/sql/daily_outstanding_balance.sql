WITH days AS (
    SELECT *, unnest(range(366)) AS day FROM sub_balances WHERE rec_id2 IS NOT NULL
), checked AS (
    SELECT *, 1704067200 + 86400 * day AS midnight,
           (valid_from IS NULL OR valid_from <= midnight)
           AND (valid_to IS NULL OR valid_to = 0 OR valid_to > midnight) AS is_valid
    FROM days
)
SELECT rec_id2 AS resource_id, DATE '2024-01-01' + day::INTEGER AS balance_day,
       count(*) FILTER (is_valid) AS n_valid,
       coalesce(sum(current_bal) FILTER (is_valid), 0) AS total_bal
FROM checked GROUP BY ALL
