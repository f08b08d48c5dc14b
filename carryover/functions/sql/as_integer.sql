-- Text as a 64-bit integer, or null.
CASE WHEN regexp_full_match($argument, ' *[+-]?[0-9]+ *') THEN try_cast($argument AS BIGINT) END
