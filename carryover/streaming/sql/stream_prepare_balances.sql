-- Which row of an account and resource gets which number depends on the order of arrival.
SELECT acctbalanceid, accountkey, obj_id0,
       row_number() OVER (PARTITION BY accountkey, rec_id2) AS rec_id,
       rec_id2, current_bal, valid_from, valid_to
FROM ${matched_balances:balance_feed}
