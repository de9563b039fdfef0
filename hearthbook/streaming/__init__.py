"""Streaming jobs that merge a source table's new files and appended rows into target tables.

A bank may deliver a transaction months late or redeliver it at any time, so no watermark can safely
expire an ID. Each micro-batch merge is idempotent: on restart, Spark replays the last batch without
data loss or duplicates. Files must arrive in order, and all rows from one fetch or spreadsheet pull
must be in the same file.

By default, a job processes all available data in one batch and exits. Set ``files_per_batch`` to
limit the batch size, or ``poll_every`` (e.g. ``"5 minutes"``) to keep running until stopped.
"""
