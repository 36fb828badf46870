"""Table-in, table-out operators: cleaning, pricing, star schema, summaries, checks."""
