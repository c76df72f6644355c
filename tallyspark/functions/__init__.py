"""Column expressions shared by the ledger jobs; all are built-in Spark functions."""
