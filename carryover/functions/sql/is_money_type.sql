-- Whether a balance holds money.
acctbalancetype IN (2000, 2200, 2505, 2520)
OR acctbalancetype BETWEEN 2500 AND 2503
OR acctbalancetype BETWEEN 2509 AND 2513
