"""Train on confirmed rows and predict categories for the rest of the ledger."""
