-- Whether headers under the limit row `l` may be given the profile `p`.
coalesce(p.credit_floor, -99.99) = coalesce(l.credit_floor, -99.99)
AND coalesce(p.credit_limit, 10) = l.credit_limit
AND p.credit_thresholds = l.credit_thresholds
AND p.credit_thresholds_fixed = '|' || coalesce(l.credit_thresholds_fixed, '')
