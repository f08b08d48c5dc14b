-- The amount of a balance that its flag picks.
CASE interflagset WHEN 0 THEN amount0 WHEN 1 THEN amount1 END
