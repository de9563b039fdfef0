"""Read-only reporting jobs for spending analysis."""
