WITH flagged AS (
    SELECT *, coalesce(${is_money_type}
        OR acctbalancetype IN (5101, 5102, 5155, 5204, 6016, 8180)
        OR acctbalancetype BETWEEN 5002 AND 5008 OR acctbalancetype BETWEEN 5050 AND 5054
        OR acctbalancetype BETWEEN 5150 AND 5152 OR acctbalancetype BETWEEN 5200 AND 5202
        OR acctbalancetype BETWEEN 6057 AND 6060, false) AS scaled
    FROM balance_feed
)
SELECT acctbalanceid, accountkey, acctbalancetype,
       if(scaled, amount0 * 0.0001, amount0)::DECIMAL(30, 8) AS amount0,
       if(scaled, amount1 * 0.0001, amount1)::DECIMAL(30, 8) AS amount1, scaled
FROM flagged
