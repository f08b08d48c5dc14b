SELECT acctbalancetype,
       CASE WHEN coalesce(interflagset, 2) NOT IN (0, 1) THEN 'unknown_flag'
            WHEN ${counted_amount} IS NULL THEN 'missing_amount'
            ELSE 'missing_rounding' END AS cause,
       count(*) AS n_records,
       coalesce(sum(amount0), 0) AS total_amount0, coalesce(sum(amount1), 0) AS total_amount1
FROM ${with_validity:balance_feed}
WHERE accountkey IN (SELECT legacy_key FROM ${owner_routes} WHERE feed = 'balance')
  AND EXISTS (FROM ${usable_mappings}
              WHERE feed = 'balance' AND legacy_id = acctbalancetype
                AND ${rounded_balance} IS NULL)
GROUP BY ALL
