SELECT * FROM ${folded_headers:balance_headers}
