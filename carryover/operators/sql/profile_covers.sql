-- Whether the profile `p` makes a new one for the limit row `l` needless.
coalesce(p.credit_floor, 0) = coalesce(l.credit_floor, 0)
AND p.credit_limit = l.credit_limit
AND p.credit_thresholds = l.credit_thresholds
