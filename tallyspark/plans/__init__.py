"""Jobs: each reads a stored ledger folder and returns (or writes) one report or table.

A job takes the Spark session, the folder holding the ledger tables and the
report's parameters.  Beside each job sits, where one exists, a DuckDB SQL
statement of the same result over the same tables (registered as views
under their stored names), used to test the job.
"""
