"""Ingest the bank feed and manual files into the stored tables, never overwriting existing rows."""
