SELECT shard, make_timestamp(applied * 1000000)::DATE AS apply_day, count(*) AS n_records,
       count(*) FILTER (epoch_us(staged_at) > (applied + 604800) * 1000000) AS n_late,
       coalesce(sum(${counted_amount}), 0) AS total_amount
FROM (SELECT *, ${epoch_seconds:applytime} AS applied FROM balance_feed)
WHERE applied IS NOT NULL GROUP BY ALL
