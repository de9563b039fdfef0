"""Record the input files and planned shuffles of the DataFrames that a job writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@dataclass
class WriteRecorder:
    """Stores the columns of each planned shuffle and the input files of each write."""

    shuffles: list[set[str]] = field(default_factory=list)
    inputs: list[list[str]] = field(default_factory=list)

    def shuffles_of(self, column: str) -> int:
        return sum(column in columns for columns in self.shuffles)

    def readers_of(self, path_part: str) -> int:
        return sum(any(path_part in path for path in files) for files in self.inputs)


@contextmanager
def watching_writes() -> Iterator[WriteRecorder]:
    """Record every Parquet write from any thread while the context is active."""
    original_write = DataFrameWriter.parquet
    recorder = WriteRecorder()

    def write_spy(writer, *args, **options):
        df = writer._df
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plan = explain(df._jdf.queryExecution(), "formatted")
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
            recorder.shuffles.append(set(re.findall(r"(\w+)#", columns)))
        recorder.inputs.append(df.inputFiles())
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield recorder
