"""Job plans: lazy results per run, the daily chain with its stored tables, and named queries."""
