SELECT * FROM balance_feed WHERE acctbalanceid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY acctbalanceid
    ORDER BY staged_at DESC, applytime DESC NULLS LAST, expiretime DESC NULLS LAST,
             accountkey DESC NULLS LAST, amount0 DESC NULLS LAST, amount1 DESC NULLS LAST,
             acctbalancetype DESC NULLS LAST, homecbp DESC NULLS LAST, interflagset DESC NULLS LAST,
             brm_res_id DESC NULLS LAST, shard DESC) = 1
