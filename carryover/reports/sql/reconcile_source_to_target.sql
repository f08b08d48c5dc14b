WITH legacy AS (
    SELECT accountkey, count(*) AS n_records, coalesce(sum(${exact_balance}), 0) AS legacy_total
    FROM ${balance_records} WHERE ${is_money_type} AND accountkey IS NOT NULL GROUP BY accountkey
), loaded AS (
    SELECT accountkey, count(*) AS n, sum(current_bal) AS amount
    FROM ${accepted_balances} WHERE ${is_money_type} GROUP BY accountkey
)
SELECT legacy.*, coalesce(n, 0) AS n_loaded, coalesce(amount, 0) AS loaded_total,
       loaded_total - legacy_total AS difference,
       CASE WHEN n_loaded < n_records THEN 'short' WHEN n_loaded > n_records THEN 'multiplied'
            WHEN difference != 0 THEN 'differs' ELSE 'equal' END AS verdict
FROM legacy LEFT JOIN loaded USING (accountkey)
