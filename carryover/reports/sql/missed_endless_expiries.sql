SELECT rec_id2 AS resource_id, valid_to, count(*) AS n_rows, count(DISTINCT obj_id0) AS n_groups,
       coalesce(sum(current_bal), 0) AS total_bal
FROM sub_balances
WHERE valid_to >= epoch(DATE '2036-12-31')::BIGINT AND valid_to != epoch(DATE '2037-01-01')::BIGINT
GROUP BY ALL
