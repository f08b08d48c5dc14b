SELECT subskey, cumulateid, ${epoch_seconds:applytime} AS valid_from, staged_at, amount,
       count(*) OVER (PARTITION BY subskey, cumulateid) AS n_records
FROM accumulator_feed
WHERE subskey IS NOT NULL AND cumulateid IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subskey, cumulateid
        ORDER BY valid_from DESC, staged_at DESC, amount DESC NULLS LAST) = 1
