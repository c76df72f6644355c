"""Training-data jobs over a corpus of documents: scoring, filtering, deduplication, mixing, encoding and search."""
