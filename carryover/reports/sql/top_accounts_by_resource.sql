SELECT rec_id2 AS resource_id,
       row_number() OVER (
           PARTITION BY rec_id2
               ORDER BY abs(sum(current_bal)) DESC, account_obj_id0)::INTEGER AS place,
       account_obj_id0, sum(current_bal) AS total_bal, count(DISTINCT obj_id0) AS n_groups
FROM sub_balances JOIN balance_groups ON poid_id0 = obj_id0
WHERE rec_id2 IS NOT NULL AND current_bal IS NOT NULL AND account_obj_id0 IS NOT NULL
GROUP BY rec_id2, account_obj_id0 QUALIFY place <= 20
