SELECT * FROM ${negated_counters:sub_balances}
