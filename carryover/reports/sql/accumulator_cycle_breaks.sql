WITH cycles AS (
    SELECT subskey, cumulateid, ${epoch_seconds:applytime} AS valid_from, amount, preamount
    FROM accumulator_feed
    WHERE subskey IS NOT NULL AND cumulateid IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subskey, cumulateid, valid_from
        ORDER BY staged_at DESC, amount DESC NULLS LAST, preamount DESC NULLS LAST) = 1
)
SELECT subskey, cumulateid, valid_from, lag(valid_from) OVER counter AS previous_from,
       lag(amount) OVER counter AS previous_amount, preamount
FROM cycles WINDOW counter AS (PARTITION BY subskey, cumulateid ORDER BY valid_from)
QUALIFY previous_amount != preamount
