WITH sized AS (
    SELECT acctbalanceid, accountkey, acctbalancetype, ${counted_amount} AS amount
    FROM balance_feed WHERE acctbalancetype IS NOT NULL AND amount != 0
)
SELECT *, (ln(abs(amount)) - avg(ln(abs(amount))) OVER type)
    / stddev_pop(ln(abs(amount))) OVER type AS z_score
FROM sized WINDOW type AS (PARTITION BY acctbalancetype)
QUALIFY count(*) OVER type >= 30 AND count(DISTINCT abs(amount)) OVER type > 1 AND abs(z_score) > 4
