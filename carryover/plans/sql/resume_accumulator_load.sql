WITH extended AS ${extended_subs:accumulator}
SELECT * FROM ${negated_counters:extended}
