"""Household bookkeeping on Spark: build a labelled ledger from bank feeds and statement files.

``functions`` contains column expressions, ``operators`` domain-independent DataFrame
transformations, ``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` streaming
jobs.
"""

__version__ = "0.1.0"
