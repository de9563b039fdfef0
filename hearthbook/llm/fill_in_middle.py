"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), built with a secondary sort.

Each text is split into a prefix, middle and suffix, and the middle is moved to the end so that a
left-to-right model learns infilling. Each part is emitted as bounded-size pieces keyed by document
and output position. The shuffle sort reorders the pieces, which are then streamed into the new
text and its digest. Restoring keys the pieces by their original positions and sorts them again.
Each document is already in a single task by then, so that sort needs no second shuffle.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise, permutations
from operator import itemgetter

import numpy as np
import zstandard
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_intdigest

from hearthbook.llm.frames import quoted
from hearthbook.session import distribute_package

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_ORDERS = {
    PREFIX_FIRST: (_PREFIX, _SUFFIX, _MIDDLE),
    SUFFIX_FIRST: (_SUFFIX, _PREFIX, _MIDDLE),
}

# Sort key of the header record, which holds a row's other columns and sorts before its text.
_HEADER = (-1, 0)

# Target bytes of text sorted per task, well within a Python worker's memory.
_TASK_BYTES = 64 << 20

# A row's new column values and its text sections keyed by output position (None for null text).
_SplitResult = tuple[tuple, dict[int, bytes] | None]


@dataclass(frozen=True)
class FimConfig:
    """FIM transformation settings. Random choices depend only on ``seed`` and ``doc_id``.

    ``sentinels`` precede the prefix, middle and suffix respectively. ``piece_units`` limits the
    size of each shuffled piece and does not affect the output.
    """

    seed: int = 1
    percent_rearranged: int = 90
    percent_suffix_first: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_units: int = 16_384

    def __post_init__(self) -> None:
        sentinels = self.sentinels
        suffixes = tuple(
            sentinel[i:] for sentinel in sentinels for i in range(1, len(sentinel))
        )
        has_nested = any(inner in outer for inner, outer in permutations(sentinels, 2))
        if has_nested or any(sentinel.startswith(suffixes) for sentinel in sentinels):
            raise ValueError("Sentinels that overlap would make an example ambiguous")
        if self.piece_units < 1:
            raise ValueError("A piece needs at least one unit")


def fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Replace each ``text`` with its fill-in-the-middle example.

    A unit is a run of ASCII letters or any other single character; both split points fall on unit
    boundaries. Adds ``n`` (unit count), ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars``
    and ``middle_chars`` (in code points, null if plain) and ``output_sha256``.

    Null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has a
    null ``doc_id``. There is no length limit, and equal split points produce an empty middle. Each
    input row, including duplicates, produces one output row. Other columns are preserved unless an
    output column has the same name. Empty input returns an empty DataFrame.
    """
    sentinels = [sentinel.encode() for sentinel in config.sentinels]

    def split_text(doc_id: int | None, text: bytes) -> _SplitResult:
        bounds = _unit_bounds(text)
        n = len(bounds) - 1
        digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).digest()
        *split_draws, fim_draw, form_draw = struct.unpack_from(">4I", digest)
        ineligible = (
            doc_id is None
            or not text
            or any(sentinel in text for sentinel in sentinels)
        )
        if ineligible or fim_draw % 100 >= config.percent_rearranged:
            return (n, PLAIN, None, None), {0: text}
        form = (
            SUFFIX_FIRST
            if form_draw % 100 < config.percent_suffix_first
            else PREFIX_FIRST
        )
        middle_start, middle_end = sorted(
            bounds[draw % (n + 1)] for draw in split_draws
        )
        parts = text[:middle_start], text[middle_start:middle_end], text[middle_end:]
        sections = {}
        for part, content in enumerate(parts):
            position = 2 * _ORDERS[form].index(part)
            sections |= {position: sentinels[part], position + 1: content}
        return (
            n,
            form,
            _count_chars(parts[_PREFIX]),
            _count_chars(parts[_MIDDLE]),
        ), sections

    def shuffle_and_sort(pieces: RDD) -> RDD:
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        num_partitions = max(
            math.ceil(total_bytes / _TASK_BYTES), pieces.getNumPartitions()
        )
        return pieces.repartitionAndSortWithinPartitions(
            num_partitions, lambda key: sum(key[0])
        )

    ddl = "n LONG, form STRING, prefix_chars LONG, middle_chars LONG, output_sha256 STRING"
    return _rearrange_texts(
        docs, "doc_id", split_text, shuffle_and_sort, ddl, config.piece_units
    )


def restore(examples: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Restore each original ``text`` using only its ``form``, and add ``restored_sha256``.

    Both are null if the form is null or unknown, or if the text lacks that form's sentinels. Null
    text is treated as empty. Rows and other columns are handled as in :func:`fill_in_middle`.
    """
    sentinels = [sentinel.encode() for sentinel in config.sentinels]

    def split_text(form: str | None, text: bytes) -> _SplitResult:
        if form not in _ORDERS:
            return (), {0: text} if form == PLAIN else None
        sections = {}
        for part in reversed(_ORDERS[form]):
            text, found, sections[part] = text.partition(sentinels[part])
            if not found:
                return (), None
        return (), None if text else sections

    def sort_locally(pieces: RDD) -> RDD:
        return pieces.mapPartitions(_group_by_document).flatMap(
            partial(sorted, key=itemgetter(0))
        )

    return _rearrange_texts(
        examples,
        "form",
        split_text,
        sort_locally,
        "restored_sha256 STRING",
        config.piece_units,
    )


def _rearrange_texts(
    df: DataFrame,
    control_column: str,
    split_fn: Callable[..., _SplitResult],
    sort_fn: Callable[[RDD], RDD],
    new_columns_ddl: str,
    piece_units: int,
) -> DataFrame:
    """Rebuild each text from the sections ``split_fn`` returns for it and its ``control_column``.

    ``new_columns_ddl`` declares the columns from ``split_fn``, followed by the new text's digest.
    """
    distribute_package(df.sparkSession)
    new_schema = StructType.fromDDL(f"{new_columns_ddl}, text STRING")
    passthrough_df = df.drop(*new_schema.names)

    def emit_pieces(partition_id: int, records: Iterable[Row]) -> Iterator[tuple]:
        compress = zstandard.ZstdCompressor(level=1).compress
        occurrences = Counter()
        for control_value, text, *passthrough in records:
            # Duplicate rows are interchangeable, so numbering them needs no stable input order.
            row_hash = xxh3_128_intdigest(repr(passthrough).encode() + text)
            occurrences[row_hash] += 1
            doc_key = row_hash, partition_id, occurrences[row_hash]
            new_values, sections = split_fn(control_value, bytes(text))
            yield (doc_key, _HEADER), (
                (*passthrough, *new_values),
                sections is not None,
            )
            for position, section in (sections or {}).items():
                for start, stop in _piece_bounds(section, piece_units):
                    yield (doc_key, (position, start)), compress(section[start:stop])

    def assemble_rows(pieces: Iterable[tuple]) -> Iterator[tuple]:
        decompress = zstandard.ZstdDecompressor().decompress
        for doc_pieces in _group_by_document(pieces):
            _, (values, has_text) = next(doc_pieces)
            digest, text = hashlib.sha256(), bytearray()
            for _, compressed in doc_pieces:
                piece = decompress(compressed)
                digest.update(piece)
                text += piece
            result = digest.hexdigest(), text.decode(errors="replace")
            yield *values, *(result if has_text else (None, None))

    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = df.select(
        control_column, text_bytes, *map(quoted, passthrough_df.columns)
    ).rdd
    schema = StructType(passthrough_df.schema.fields + new_schema.fields)
    assembled = sort_fn(records.mapPartitionsWithIndex(emit_pieces)).mapPartitions(
        assemble_rows
    )
    return df.sparkSession.createDataFrame(assembled, schema, verifySchema=False)


def _group_by_document(pieces: Iterable[tuple]) -> Iterator[Iterator[tuple]]:
    return (group for _, group in groupby(pieces, key=lambda piece: piece[0][0]))


def _unit_bounds(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the text length."""
    data = np.frombuffer(text, np.uint8)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] & 0xC0 != 0x80) & ~(is_letter[1:] & is_letter[:-1])
    return np.flatnonzero(is_boundary)


def _piece_bounds(section: bytes, max_units: int) -> Iterable[tuple[int, int]]:
    if len(section) <= max_units:
        return [(0, len(section))]
    return pairwise([*_unit_bounds(section)[:-1:max_units].tolist(), len(section)])


def _count_chars(text: bytes) -> int:
    return len(text.decode(errors="replace"))
