"""Reading and writing ledger tables: Parquet at rest, CSV for exchange."""
