-- The numbered sub-balances of the current balance extracts.
WITH records AS MATERIALIZED ${balance_records}
SELECT *, row_number() OVER (
    PARTITION BY shard, accountkey, rec_id2
    ORDER BY acctbalanceid NULLS FIRST, valid_from NULLS FIRST, valid_to NULLS FIRST,
             current_bal NULLS FIRST, obj_id0, acctbalancetype) AS rec_id
FROM ${matched_balances:records}
