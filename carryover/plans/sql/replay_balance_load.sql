WITH extended AS MATERIALIZED ${extended_headers:balance},
children AS (
    SELECT obj_id0, rec_id2 AS rec_id, count(*) AS n, sum(current_bal) AS amount
    FROM ${load_balances} GROUP BY obj_id0, rec_id2
)
SELECT obj_id0, rec_id, credit_profile, coalesce(n, 0) AS n_subs, coalesce(amount, 0) AS total_bal
FROM ${folded_headers:extended} LEFT JOIN children USING (obj_id0, rec_id)
