WITH laid_out AS (
    SELECT rec_id2 AS resource_id,
           sum(abs(current_bal)) OVER (
               PARTITION BY rec_id2 ORDER BY obj_id0 NULLS FIRST, rec_id NULLS FIRST, current_bal
               ROWS UNBOUNDED PRECEDING) AS running_total,
           obj_id0, rec_id, current_bal
    FROM sub_balances WHERE rec_id2 IS NOT NULL AND current_bal IS NOT NULL
)
SELECT *, (floor(running_total)::HUGEINT // 10000
           - floor(running_total - abs(current_bal))::HUGEINT // 10000)::BIGINT AS n_hits
FROM laid_out WHERE n_hits > 0
