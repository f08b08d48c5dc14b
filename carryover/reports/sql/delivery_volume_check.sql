WITH daily AS (
    SELECT feed, shard, staged_at::DATE AS day, count(*) AS n FROM ${staged_records} GROUP BY ALL
), calendar AS (
    SELECT feed, min(day) AS first_day,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS staged_day
    FROM daily GROUP BY feed
)
SELECT feed, shard, staged_day, sum(if(day = staged_day, n, 0))::BIGINT AS n_records,
       sum(if(staged_day - day BETWEEN 1 AND 7, n, 0))::BIGINT AS prior_week_records,
       CASE WHEN n_records = 0 THEN 'missing'
            WHEN staged_day - first_day >= 7 AND 7 * n_records > 3 * prior_week_records THEN 'spike'
            ELSE 'ok' END AS verdict
FROM calendar JOIN daily USING (feed) GROUP BY feed, shard, staged_day, first_day
