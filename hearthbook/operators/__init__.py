"""Generic DataFrame operators with no banking-specific logic.

All of them handle data skew, staying balanced when a single key holds a large share of the rows.
"""
