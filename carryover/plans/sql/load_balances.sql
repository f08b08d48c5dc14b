WITH extended AS ${extended_subs:balance}
SELECT * FROM ${folded_subs:extended}
