WITH latest AS MATERIALIZED (
    SELECT * FROM balance_feed QUALIFY staged_at = max(staged_at) OVER (PARTITION BY acctbalanceid)
), compared AS (
    SELECT acctbalanceid,
           (SELECT max(staged_at) FROM latest l
                   WHERE l.acctbalanceid = r.acctbalanceid) AS last_staged_at,
           EXISTS (FROM latest l
                   WHERE l.acctbalanceid = r.acctbalanceid
                     AND l.accountkey IS NOT DISTINCT FROM r.accountkey
                     AND l.acctbalancetype IS NOT DISTINCT FROM r.acctbalancetype
                     AND l.amount0 IS NOT DISTINCT FROM r.amount0
                     AND l.amount1 IS NOT DISTINCT FROM r.amount1
                     AND l.interflagset IS NOT DISTINCT FROM r.interflagset) AS is_same
    FROM ${balance_records} r WHERE acctbalanceid IS NOT NULL
)
SELECT acctbalanceid,
       CASE WHEN last_staged_at IS NULL THEN 'new'
            WHEN bool_and(is_same) THEN 'unchanged' ELSE 'changed' END AS change,
       count(*) AS n_records, last_staged_at
FROM compared GROUP BY acctbalanceid, last_staged_at
