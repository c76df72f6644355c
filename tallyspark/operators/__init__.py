"""DataFrame operators over ledger tables: filters, joins, aggregates, ids and table changes."""
