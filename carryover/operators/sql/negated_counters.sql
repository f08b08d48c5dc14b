-- A table of sub-balances with its usage counters negative.
SELECT * REPLACE (if(rec_id2 > 20000000, -abs(current_bal), current_bal) AS current_bal)
FROM $argument
