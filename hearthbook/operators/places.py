"""Late materialisation: select stored rows by a few columns without shuffling the other columns.

A join or window used only for filtering would otherwise shuffle and sort full rows, including
their payloads. Here it carries each row's file position instead. The selected positions are
encoded as a bitmap with one bit per row, which a second scan looks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import materialise_with_count

ROW_POSITION = "_place"
NULL_POSITION = "CAST(NULL AS STRUCT<file: BIGINT, number: BIGINT>)"

_BLOCK_ROWS = 4096

# Each block's bitmap takes about 1 KB. Above this many blocks, fall back to a shuffle join.
_MOST_BROADCAST_BLOCKS = 32768


def with_row_position(scan: DataFrame) -> DataFrame:
    """Add each row's file path hash and row index. ``scan`` must read Parquet files directly."""
    position = (
        "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS number)"
    )
    return scan.withColumn(ROW_POSITION, F.expr(position))


def flag_by_position(df: DataFrame, selected: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether each row's position is in ``selected``."""
    block_keys = {
        "_file": F.col(f"{ROW_POSITION}.file"),
        "_block": F.expr(f"{ROW_POSITION}.number DIV {_BLOCK_ROWS}"),
    }
    word_idx = f"int({ROW_POSITION}.number % {_BLOCK_ROWS} DIV 64)"
    mask = f"shiftleft(1L, int({ROW_POSITION}.number % 64))"
    bitmaps, n_blocks = materialise_with_count(
        selected.withColumns(block_keys)
        .groupBy(*block_keys, F.expr(f"{word_idx} AS word"))
        .agg(F.expr(f"bit_or({mask}) AS bits"))
        .groupBy(*block_keys)
        .agg(F.expr("map_from_entries(collect_list((word, bits))) AS _words"))
    )
    if not n_blocks:
        return df.withColumn(output_col, F.lit(False))
    if n_blocks <= _MOST_BROADCAST_BLOCKS:
        bitmaps = F.broadcast(bitmaps)
    is_selected = F.expr(
        f"coalesce(try_element_at(_words, {word_idx}) & {mask}, 0) != 0"
    ).alias(output_col)
    joined = df.withColumns(block_keys).join(bitmaps, list(block_keys), "left")
    return joined.select(*df.columns, is_selected)


def filter_by_position(df: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep the rows whose position is in ``selected`` and drop the position column."""
    return (
        flag_by_position(df, selected, "_chosen")
        .filter("_chosen")
        .drop("_chosen", ROW_POSITION)
    )
