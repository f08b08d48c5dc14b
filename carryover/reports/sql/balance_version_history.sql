WITH deliveries AS (
    SELECT * FROM balance_feed WHERE acctbalanceid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY acctbalanceid, staged_at
        ORDER BY amount0 DESC NULLS LAST, amount1 DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM deliveries WINDOW balance AS (PARTITION BY acctbalanceid ORDER BY staged_at)
    QUALIFY row_number() OVER balance = 1
         OR amount0 IS DISTINCT FROM lag(amount0) OVER balance
         OR amount1 IS DISTINCT FROM lag(amount1) OVER balance
), versions AS (
    SELECT acctbalanceid, row_number() OVER balance AS version_no, amount0, amount1,
           staged_at AS known_from, lead(staged_at) OVER balance AS known_to
    FROM starts WINDOW balance AS (PARTITION BY acctbalanceid ORDER BY staged_at)
)
SELECT *, (SELECT count(*) FROM deliveries d
           WHERE d.acctbalanceid = v.acctbalanceid AND d.staged_at >= known_from
             AND (known_to IS NULL OR d.staged_at < known_to)) AS n_deliveries
FROM versions v
