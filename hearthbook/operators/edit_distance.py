"""Compute edit distances for one bounded tile of the neighbour search.

Spark's ``levenshtein`` computes the full distance matrix for every pair. Myers' bit-vector algorithm
(JACM 46(3), 1999) updates one machine word of cells at a time, vectorised here across pairs with NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WORD_BITS = 32

# Pairs per batch, kept small enough for the batch state to fit in the CPU cache.
_PAIR_BATCH_SIZE = 12288


class PackedStrings:
    """Strings packed into a flat array of Unicode code points."""

    def __init__(self, strings: Sequence[str]):
        self.count = len(strings)
        self.lengths = np.fromiter(map(len, strings), np.int32, self.count)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
        self.owners = np.repeat(np.arange(self.count), self.lengths)
        self.offsets = np.arange(len(self.codes)) - self.starts[self.owners]
        self.alphabet, symbols = np.unique(self.codes, return_inverse=True)
        self.symbols = symbols.astype(np.min_scalar_type(len(self.alphabet)))


def distances(
    left: PackedStrings,
    right: PackedStrings,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return the exact edit distance between the full strings ``left[left_idx[i]]`` and ``right[right_idx[i]]``."""
    word_count = -(-int(left.lengths.max()) // WORD_BITS)
    in_right_alphabet = np.isin(left.codes, right.alphabet)
    word_idx, bit_idx = np.divmod(left.offsets[in_right_alphabet], WORD_BITS)
    symbols = np.searchsorted(right.alphabet, left.codes[in_right_alphabet])
    matches = np.zeros((word_count, left.count, len(right.alphabet)), np.uint32)
    np.bitwise_or.at(
        matches,
        (word_idx, left.owners[in_right_alphabet], symbols),
        (1 << bit_idx).astype(np.uint32),
    )

    pos_deltas, neg_deltas = _compute_last_column_deltas(
        matches, left_idx, right, right_idx
    )
    return _get_cell_value(
        pos_deltas, neg_deltas, left.lengths[left_idx], right.lengths[right_idx]
    )


def _compute_last_column_deltas(
    matches: np.ndarray,
    pattern_idx: np.ndarray,
    texts: PackedStrings,
    text_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return bit vectors of the +1 and -1 vertical deltas in the last column of each pair's distance matrix.

    ``matches[word, pattern, symbol]`` is a bitmask of the positions where the symbol occurs in the pattern.
    """
    word_count, _, symbol_count = matches.shape
    pos_deltas, neg_deltas = np.empty((2, word_count, len(text_idx)), np.uint32)
    downcast_lengths = texts.lengths.astype(np.min_scalar_type(texts.lengths.max()))
    longest_first = np.argsort(downcast_lengths[text_idx], kind="stable")[::-1]
    for batch_start in range(0, len(text_idx), _PAIR_BATCH_SIZE):
        pair_idx = longest_first[batch_start : batch_start + _PAIR_BATCH_SIZE]
        lengths = texts.lengths[text_idx[pair_idx]]
        starts = texts.starts[text_idx[pair_idx]]
        row_offsets = pattern_idx[pair_idx] * symbol_count
        vertical_neg = np.zeros((word_count, len(pair_idx)), np.uint32)
        vertical_pos = ~vertical_neg
        for column, active_count in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            match_idx = row_offsets[:active_count] + texts.symbols[column:].take(
                starts[:active_count], mode="clip"
            )
            carry = None
            for word in range(word_count):
                mask = matches[word].take(match_idx, mode="clip")
                carry = _advance_column(
                    mask,
                    vertical_pos[word, :active_count],
                    vertical_neg[word, :active_count],
                    carry,
                )
        pos_deltas[:, pair_idx], neg_deltas[:, pair_idx] = vertical_pos, vertical_neg
    return pos_deltas, neg_deltas


def _advance_column(
    match_mask: np.ndarray,
    vertical_pos: np.ndarray,
    vertical_neg: np.ndarray,
    carry: tuple | None,
) -> tuple:
    """Advance one word of a column by one character in place and return its horizontal deltas."""
    x_vertical = match_mask | vertical_neg
    carry_pos, carry_neg = (
        (deltas >> (WORD_BITS - 1) for deltas in carry) if carry else (1, 0)
    )
    match_mask |= carry_neg
    x_horizontal = (
        ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
    ) | match_mask
    horizontal_pos = vertical_neg | ~(x_horizontal | vertical_pos)
    horizontal_neg = vertical_pos & x_horizontal
    shifted_pos = horizontal_pos << 1 | carry_pos
    np.bitwise_or(
        horizontal_neg << 1 | carry_neg, ~(x_vertical | shifted_pos), out=vertical_pos
    )
    np.bitwise_and(shifted_pos, x_vertical, out=vertical_neg)
    return horizontal_pos, horizontal_neg


def _get_cell_value(
    pos_deltas: np.ndarray, neg_deltas: np.ndarray, row: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return each column's value at ``row`` by adding its vertical deltas to ``initial``, the value at row 0."""
    value = initial.astype(np.int32)
    for word, (vertical_pos, vertical_neg) in enumerate(zip(pos_deltas, neg_deltas)):
        prefix_mask = (np.int64(1) << np.clip(row - word * WORD_BITS, 0, WORD_BITS)) - 1
        value += np.bitwise_count(vertical_pos & prefix_mask)
        value -= np.bitwise_count(vertical_neg & prefix_mask)
    return value
