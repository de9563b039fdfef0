"""Removing repeated runs of lines, such as menus and footers, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    WHITESPACE_CHARS,
    join_document_results,
    select_keyed_texts,
    let,
    with_struct_fields,
)
from hearthbook.operators.joins import lookup_join
from hearthbook.session import materialise, tidy

_HASH_COLUMNS = ["high", "low"]


@tidy
def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove each line that lies in ``window`` consecutive lines which occurred before.

    Lines end at line feeds and compare exactly, by a 128-bit hash. "Before" means in a document
    with a smaller ``doc_id`` or earlier in the same one, and is judged on the input. Every row
    comes back with the remaining lines as ``text``, and with ``n_lines`` and ``n_removed``; other
    columns pass through unless they have one of these names.

    A null text stays null and has no lines, and an empty text has one. A window without a word is
    never a repeat. Rows without an id take no part. Repeated rows are one document and get the same
    result; different texts under one id are ordered by their hash. Texts may have any length.
    No rows give no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    windows = materialise(_hash_line_windows(docs, window))
    place = F.struct(*DOCUMENT_KEY_COLUMNS, "start")
    firsts = windows.groupBy(_HASH_COLUMNS).agg(
        F.min(place).alias("first"), F.count("*").alias("times")
    )
    repeats = (
        lookup_join(windows, firsts.filter("times > 1"), _HASH_COLUMNS)
        .filter(place != F.col("first"))
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )
    marked, name = join_document_results(docs, materialise(repeats), "starts")
    starts = F.coalesce(name, F.array().cast("ARRAY<INT>"))

    def outcome(lines: Column) -> Column:
        return let(
            _get_uncovered_lines(lines, starts, window),
            lambda kept: F.struct(
                F.array_join(kept, "\n").alias("text"),
                _count_lines(lines).alias("n_lines"),
                (_count_lines(lines) - _count_lines(kept)).alias("n_removed"),
            ),
        )

    return with_struct_fields(marked, let(F.split("text", "\n"), outcome)).drop(name)


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    def hashed(run: Column) -> Column:
        halves = (F.xxhash64(F.lit(half), run).alias(half) for half in _HASH_COLUMNS)
        return F.when(
            F.exists(run, lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")),
            F.struct(*halves),
        )

    def all_hashed(lines: Column) -> Column:
        leading = F.slice(lines, 1, F.greatest(F.size(lines) - window + 1, F.lit(0)))
        return F.transform(
            leading, lambda _, start: hashed(F.slice(lines, start + 1, window))
        )

    hashes = let(F.split("text", "\n"), all_hashed)
    return (
        select_keyed_texts(docs)
        .filter("doc_id IS NOT NULL")
        .select(*DOCUMENT_KEY_COLUMNS, F.posexplode(hashes).alias("start", "hash"))
        .filter("hash IS NOT NULL")
        .select(*DOCUMENT_KEY_COLUMNS, "start", "hash.*")
    )


def _get_uncovered_lines(lines: Column, starts: Column, window: int) -> Column:
    """The lines between the sorted windows. Overlapping windows merge, as their gap is empty."""
    gap_starts = F.array_prepend(F.transform(starts, lambda start: start + window), 0)
    gap_stops = F.array_append(starts, F.size(lines))

    def gap(start: Column, stop: Column) -> Column:
        return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

    return F.flatten(F.zip_with(gap_starts, gap_stops, gap))


def _count_lines(lines: Column) -> Column:
    return F.coalesce(F.array_size(lines), F.lit(0)).cast("long")
