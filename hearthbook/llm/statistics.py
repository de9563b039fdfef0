"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from hearthbook.llm import arrays
from hearthbook.llm.words import Words

SYMBOLS = "#*$%&|<>"

BASE_COUNTS_SCHEMA = "n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG"

# Common function words of English, French, German and Spanish.
FUNCTION_WORDS = """
    a and are as be for from in is it of on that the this to was with
    au de des du en et la le les pour que sur un une
    das den der die ein eine für ist mit und von zu
    con del el es las los para por una y
"""

_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": SYMBOLS,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "spaces": string.whitespace,
}

_REPEAT_WINDOW = 3


def compute_base_counts(words: Words) -> tuple[np.ndarray, ...]:
    """Compute the ``BASE_COUNTS_SCHEMA`` columns for each text."""
    is_leading_byte = (words.data & 0xC0) != 0x80
    return (
        words.counts,
        arrays.row_sums(words.solid & is_leading_byte, words.text_offsets),
        _count_symbols(words),
        _count_lines(words)[1],
        _count_repeated_words(words),
    )


def is_prose(words: Words) -> np.ndarray:
    """Flag texts with at most one symbol per ten words and no more upper case than lower case."""
    n_upper, n_lower = (
        arrays.row_sums((words.data >= low) & (words.data <= high), words.text_offsets)
        for low, high in (b"AZ", b"az")
    )
    return (10 * _count_symbols(words) <= words.counts) & (n_upper <= n_lower)


def features(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector for each text independently; null or empty texts get all zeros."""
    words = Words(texts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(words.text_offsets), 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(values, words.offsets) / n_words

    kind_lookup = np.full(256, len(_BYTE_KINDS), np.uint8)
    for kind, chars in enumerate(_BYTE_KINDS.values()):
        kind_lookup[list(chars.encode())] = kind
    byte_kinds = kind_lookup.take(words.data)
    lower_case, upper_case = 0, 1

    lengths = words.stops - words.starts
    frequencies = _count_occurrences_in_text(words.hashes, arrays.owners(words.counts))
    function_word_hashes = Words(pa.array([FUNCTION_WORDS])).hashes
    n_lines, n_dup_lines, n_sentence_lines = _count_lines(words)
    columns = [
        words.counts,
        words.counts / np.maximum(n_lines, 1),
        n_dup_lines / np.maximum(n_lines, 1),
        n_sentence_lines / np.maximum(n_lines, 1),
        _count_repeated_words(words) / n_words,
        mean_over_words(1 / frequencies),
        mean_over_words(frequencies - 1) / n_words,
        mean_over_words(lengths),
        mean_over_words(lengths == 1),
        mean_over_words(lengths > 20),
        mean_over_words(np.isin(words.hashes, function_word_hashes)),
        mean_over_words(byte_kinds[words.starts] == upper_case),
        mean_over_words(byte_kinds[words.stops - 1] == lower_case),
        *(
            arrays.row_sums(byte_kinds == kind, words.text_offsets) / n_bytes
            for kind in range(len(_BYTE_KINDS) + 1)
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_occurrences_in_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Count how often each hash occurs within its own text."""
    codes = (
        pa.array(hashes + text_idx.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(codes)[codes]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    text_idx, window_starts = words.windows(_REPEAT_WINDOW)
    dup_starts = window_starts[
        _count_occurrences_in_text(
            words.run_hashes(window_starts, _REPEAT_WINDOW), text_idx
        )
        > 1
    ]
    return arrays.row_sums(
        arrays.build_range_mask(len(words), dup_starts, dup_starts + _REPEAT_WINDOW),
        words.offsets,
    )


def _count_lines(words: Words) -> np.ndarray:
    """Count each text's non-blank lines, duplicates of earlier lines, and lines ending in "."."""
    counts = []
    for text in np.split(words.data, words.text_offsets[1:-1]):
        lines = [
            line for line in text.tobytes().split(b"\n") if line and not line.isspace()
        ]
        n_sentence_lines = sum(line.endswith(b".") for line in lines)
        counts.append((len(lines), len(lines) - len(set(lines)), n_sentence_lines))
    return np.array(counts, np.int64).T


def _count_symbols(words: Words) -> np.ndarray:
    is_symbol = np.logical_or.reduce([words.data == byte for byte in SYMBOLS.encode()])
    return arrays.row_sums(is_symbol, words.text_offsets)
