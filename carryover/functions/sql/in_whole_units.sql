-- A balance's amount, divided by 10,000 if it is money.
CASE WHEN ${is_money_type} THEN $argument * 0.0001 ELSE $argument END::DECIMAL(30, 8)
