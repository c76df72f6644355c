"""Structured Streaming jobs: balances and cash flow kept current as entries
arrive, and statement files imported as they land in a folder.

Each job checkpoints its progress (and its aggregation state) to a
checkpoint folder, and each micro-batch writes its output under its own
batch id with overwrite, so a batch that reruns after a failure replaces
its own output instead of adding to it: a restart neither loses nor
double counts rows.
"""
