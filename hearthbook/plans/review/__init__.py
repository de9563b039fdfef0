"""Spreadsheet review workflow: export the ledger to review tabs and import corrections."""
