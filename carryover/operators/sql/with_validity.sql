-- The records of a table whose times are each missing or readable, with both as epoch seconds.
SELECT *, ${epoch_seconds:applytime} AS valid_from, ${epoch_seconds:expiretime} AS valid_to
FROM $argument
WHERE (applytime IS NULL) = (valid_from IS NULL) AND (expiretime IS NULL) = (valid_to IS NULL)
