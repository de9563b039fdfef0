"""A journal of small, numbered JSON entries on any Hadoop file system; the latest is current."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from hearthbook.session import resolve_hadoop_path


class Journal:
    """A single-writer journal stored in a folder. Entries are written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._file_system, self._folder = resolve_hadoop_path(spark, folder)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        count = self._count()
        if not count:
            return None
        stream = self._file_system.open(self._note(count))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, entry: dict[str, Any]) -> None:
        """Append ``entry`` to the journal."""
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._note(self._count() + 1)):
            raise OSError(
                f"Could not add a note to {self._folder}; is another run writing there?"
            )

    def _count(self) -> int:
        """Count the consecutively numbered entries by binary search, avoiding a folder listing."""

        def is_missing(entry_number: int) -> bool:
            return not self._file_system.exists(self._note(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _note(self, entry_number: int):
        return self._folder.suffix(f"/{entry_number:08d}.json")
