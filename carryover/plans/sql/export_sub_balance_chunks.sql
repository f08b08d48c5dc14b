SELECT * EXCLUDE (subtype) FROM sub_balances
