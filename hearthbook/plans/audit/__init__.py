"""Data quality checks on incoming and stored data: failures, gaps, changes and orphaned keys."""
