-- An unscaled balance record's value in billing, before rounding.
CASE interflagset WHEN 0 THEN -${in_whole_units:amount0} WHEN 1 THEN -${in_whole_units:amount1} END
