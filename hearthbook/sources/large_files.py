"""Read CSV files of any size line by line, in chunks that can be parsed independently.

An uploaded file is otherwise a single string in one row, and a task holds many copies of it in
memory while parsing. Here each row is limited to a header and a fixed number of records. One quote
can shift every later record boundary, but no task needs a whole file: each input split is parsed
as if it started outside quotes, and a prefix scan over one summary row per split then identifies
the splits that did not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hearthbook.functions.csv_text import closes_quote, ends_in_quotes
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.session import resolve_hadoop_path, materialise, get_parallelism, tidy

RECORDS_PER_PART = 2000

_SPLIT_KEY = ["file_path", "split"]


@tidy
def read_in_parts(
    spark: SparkSession, folder: str, records_per_part: int = RECORDS_PER_PART
) -> DataFrame:
    """Read the CSV files under ``folder`` with the ``drop_files`` columns, one row per chunk.

    Each ``file_text`` is the file's header followed by the records starting at ``first_record``.
    ``file_id`` is derived from the file's modification time and path, so it is deterministic and
    increases with time.
    """
    numbered_lines = _with_record_numbers(_read_lines(spark, folder))
    text_expr = "array_join(sort_array(collect_list((place, line))).line, '\\n') || '\\n' AS text"
    parts = materialise(
        numbered_lines.withColumn(
            "part", F.floor(F.col("record_no") / records_per_part)
        )
        .groupBy("file_path", "landed_at", "part")
        .agg(F.expr(text_expr))
    )
    headers = parts.filter("part < 0").selectExpr("file_path", "text AS header")
    return (
        salted_lookup_join(
            parts.filter("part >= 0"), headers, "file_path", spread_by=["part"]
        )
        .repartition(get_parallelism(spark), "file_path", "part")
        .selectExpr(
            "shiftleft(unix_millis(landed_at), 20) + pmod(hash(file_path), 1 << 20) AS file_id",
            "landed_at",
            "file_path",
            f"int(part * {records_per_part}) AS first_record",
            "header || text AS file_text",
        )
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    file_system, root = resolve_hadoop_path(spark, folder)
    prefix_len = len(file_system.makeQualified(root).toString()) + 1
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return lines.selectExpr(
        f"substr(url_decode(replace(_metadata.file_path, '+', '%2B')), {prefix_len + 1}) AS file_path",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS split",
        "(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "make_valid_utf8(value) AS line",
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Keep the lines that belong to a record and add its ``record_no`` (-1 for the header)."""
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("place")
    file_window = Window.partitionBy("file_path").orderBy("split")
    record_lines = _with_record_starts(lines, split_window, file_window).filter(
        "NOT (begins AND is_blank)"
    )
    split_offsets = (
        record_lines.groupBy(_SPLIT_KEY)
        .agg(F.count_if("begins").alias("begun"))
        .select(
            *_SPLIT_KEY,
            (F.sum("begun").over(file_window) - F.col("begun")).alias("earlier"),
        )
    )
    record_no = (
        F.col("earlier")
        + F.count_if("begins").over(_cumulative_window(split_window))
        - 2
    )
    return record_lines.join(split_offsets, _SPLIT_KEY).withColumn(
        "record_no", record_no
    )


def _with_record_starts(
    lines: DataFrame, split_window: WindowSpec, file_window: WindowSpec
) -> DataFrame:
    """Flag lines that start a record (``begins``) and blank lines (``is_blank``)."""
    line = F.col("line")
    opens_quote = ends_in_quotes(line)
    stays_in_quotes = ends_in_quotes(F.concat(F.lit('"'), line))
    line_flags = {
        "opens": opens_quote,
        "resets": opens_quote == stays_in_quotes,
        "closes": closes_quote(line),
        "is_blank": line.isin("", "\r"),
    }
    local_states = materialise(
        _with_quote_state(lines.withColumns(line_flags), split_window)
    )
    split_summaries = local_states.groupBy(_SPLIT_KEY).agg(
        F.expr("max_by(ends_open, place) AS opens"),
        F.expr("bool_or(resets) AS resets"),
        F.expr("max(place) FILTER (WHERE closes) AS closed_by"),
    )
    split_states = _with_quote_state(split_summaries, file_window).selectExpr(
        *_SPLIT_KEY,
        "starts_open AS entered_open",
        "max(closed_by) OVER (PARTITION BY file_path) AS closed_by",
    )
    # An unterminated quote is treated as a literal character.
    is_continuation = (
        "starts_open != (entered_open AND NOT was_reset) AND place <= closed_by"
    )
    joined_df = local_states.join(materialise(split_states), _SPLIT_KEY)
    return joined_df.selectExpr(
        *lines.columns, "is_blank", f"({is_continuation}) IS NOT TRUE AS begins"
    )


def _with_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_open`` and ``ends_open`` per line or split, assuming the first starts unquoted.

    ``opens`` marks a segment that ends inside quotes when it starts outside them. Most segments
    preserve or toggle the quote state; ``resets`` marks one whose end state is independent of its
    start state. The state is therefore the parity of ``opens`` since the last reset, and
    ``was_reset`` indicates that the initial state no longer matters.
    """
    opens_before_reset = F.expr("if(resets, opened - int(opens), NULL)")
    return (
        segments.withColumn(
            "opened", F.count_if("opens").over(_cumulative_window(window))
        )
        .withColumn("moot", F.max(opens_before_reset).over(_cumulative_window(window)))
        .withColumn("ends_open", F.expr("(opened - coalesce(moot, 0)) % 2 = 1"))
        .withColumn("starts_open", F.lag("ends_open", default=False).over(window))
        .withColumn("was_reset", F.lag("moot").over(window).isNotNull())
        .drop("opened", "moot")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
