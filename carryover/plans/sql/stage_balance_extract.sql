SELECT * REPLACE (
    translate(applytime, 'TZ', '') AS applytime, translate(expiretime, 'TZ', '') AS expiretime,
    ${in_whole_units:amount0} AS amount0, ${in_whole_units:amount1} AS amount1)
FROM ${balance_records}
