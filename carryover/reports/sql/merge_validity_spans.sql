WITH covers AS (
    SELECT obj_id0, rec_id2 AS resource_id, valid_from, current_bal,
           coalesce(nullif(valid_to, 0), 1::HUGEINT << 64) AS ends
    FROM sub_balances WHERE obj_id0 IS NOT NULL AND rec_id2 IS NOT NULL AND ends > valid_from
), openings AS (
    SELECT DISTINCT obj_id0, resource_id, valid_from AS span_from FROM covers
    QUALIFY coalesce(valid_from > max(ends) OVER (
        PARTITION BY obj_id0, resource_id ORDER BY valid_from
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), true)
)
SELECT c.obj_id0, c.resource_id, span_from, coalesce(try_cast(max(ends) AS BIGINT), 0) AS span_to,
       count(*) AS n_rows, coalesce(sum(current_bal), 0) AS total_bal
FROM covers c ASOF JOIN openings o
  ON o.obj_id0 = c.obj_id0 AND o.resource_id = c.resource_id AND c.valid_from >= o.span_from
GROUP BY ALL
