"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

The operators take and return DataFrames. Documents require an integer ``doc_id`` column and a
``text`` column. ``queries`` applies each operator to a directory of tables. Nothing else in the
library depends on this package.
"""
