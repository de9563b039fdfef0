"""Detect duplicate records and remove invalid rows."""
