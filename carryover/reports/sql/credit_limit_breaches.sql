WITH live AS (
    SELECT obj_id0, rec_id2 AS resource_id, sum(current_bal) AS live_total
    FROM sub_balances
    WHERE (valid_from IS NULL OR valid_from <= 1719792000)
      AND (valid_to IS NULL OR valid_to = 0 OR valid_to > 1719792000)
    GROUP BY ALL
)
SELECT DISTINCT live.obj_id0, resource_id, credit_profile, live_total,
       if(live_total > credit_limit, 'over_limit', 'under_floor') AS breach,
       if(live_total > credit_limit, live_total - credit_limit, credit_floor - live_total) AS excess
FROM live
JOIN balance_headers h ON h.obj_id0 = live.obj_id0 AND h.rec_id = resource_id
JOIN credit_profiles p ON p.rec_id = credit_profile
WHERE live_total > credit_limit OR live_total < credit_floor
