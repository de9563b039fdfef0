"""Fault injection helper that fails a job immediately after a commit, then restarts it."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrame

from hearthbook.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(
    job: Callable[[], DataFrame], only: str = ""
) -> tuple[DataFrame, int]:
    """Run ``job``, failing once per table and backup label, and return (result, restart count).

    If ``only`` is set, failures are injected only for that table.
    """
    original_commit = Warehouse._commit
    failed_keys = set()

    def commit_then_fail(warehouse, name, write, backup, mode):
        output_dir = original_commit(warehouse, name, write, backup, mode)
        if (name, backup) not in failed_keys and only in ("", name):
            failed_keys.add((name, backup))
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return output_dir

    with patch.object(Warehouse, "_commit", commit_then_fail):
        for restarts in count():
            try:
                return job(), restarts
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
