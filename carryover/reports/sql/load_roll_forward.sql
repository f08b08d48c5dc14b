WITH before AS MATERIALIZED (
    SELECT 'opening' AS figure, rec_id2, 1 AS n, current_bal FROM sub_balances
    UNION ALL SELECT 'loaded', rec_id2, 1, current_bal FROM ${accepted_sub_lines:balance}
), entries AS (
    SELECT * FROM before
    UNION ALL SELECT 'moved', 765, -1, -current_bal FROM before WHERE rec_id2 = 765
    UNION ALL SELECT 'moved', 764, 1, current_bal FROM before WHERE rec_id2 = 765
    UNION ALL SELECT 'closing', rec_id2, 1, current_bal FROM ${load_balances}
)
SELECT rec_id2 AS resource_id,
       sum(if(figure = 'opening', n, 0))::BIGINT AS opening_rows,
       coalesce(sum(current_bal) FILTER (figure = 'opening'), 0) AS opening_total,
       sum(if(figure = 'loaded', n, 0))::BIGINT AS loaded_rows,
       coalesce(sum(current_bal) FILTER (figure = 'loaded'), 0) AS loaded_total,
       sum(if(figure = 'moved', n, 0))::BIGINT AS moved_rows,
       coalesce(sum(current_bal) FILTER (figure = 'moved'), 0) AS moved_total,
       sum(if(figure = 'closing', n, 0))::BIGINT AS closing_rows,
       coalesce(sum(current_bal) FILTER (figure = 'closing'), 0) AS closing_total
FROM entries GROUP BY rec_id2
