WITH stated AS (
    SELECT *, CASE WHEN valid_to != 0 AND valid_to <= 1719792000 THEN 'expired'
                   WHEN valid_from > 1719792000 THEN 'future' ELSE 'live' END AS state
    FROM sub_balances WHERE obj_id0 IS NOT NULL AND rec_id2 IS NOT NULL
)
SELECT obj_id0, rec_id2 AS resource_id, count(*) FILTER (state = 'live') AS n_live,
       coalesce(sum(current_bal) FILTER (state = 'live'), 0) AS live_total,
       coalesce(sum(current_bal) FILTER (state = 'expired'), 0) AS expired_total,
       coalesce(sum(current_bal) FILTER (state = 'future'), 0) AS future_total,
       min(valid_to) FILTER (state = 'live' AND valid_to NOT IN (0, 2114380800)) AS next_expiry
FROM stated GROUP BY ALL
