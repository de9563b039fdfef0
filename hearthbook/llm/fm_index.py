"""A bidirectional FM-index (Lam et al., 2009) over the words in one vocabulary shard.

The words are concatenated, each followed by a delimiter, into one circular text. A pattern is
represented by a suffix array interval in that text and another in its reverse, so it can be
extended in either direction. All searches in a batch advance together, one character per step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hearthbook.llm.arrays import lengths_to_offsets, run_starts

_DELIMITER = 0
_LEFT, _RIGHT = -1, 1

# Row indices of the search state matrix: the query index, the next text position to read, and the
# size and start ranks of the matched pattern's two intervals.
_SEARCH, _AT, _SIZE = range(3)
_RANK = {_LEFT: 3, _RIGHT: 4}


class WordIndex:
    """An FM-index of distinct words, each identified by its position in ``words``."""

    def __init__(self, words: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = lengths_to_offsets(self.lengths + 1)[:-1]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0)[code_points]
        self._text = np.insert(symbols, np.cumsum(self.lengths), _DELIMITER)
        reversed_text = self._text[::-1]
        suffixes = _build_suffix_array(self._text)
        self._word_at_rank = np.searchsorted(
            self._starts, suffixes[: len(words)]
        ) % len(words)
        self._beside = {
            _LEFT: _WaveletMatrix(self._text[suffixes - 1]),
            _RIGHT: _WaveletMatrix(
                reversed_text[_build_suffix_array(reversed_text) - 1]
            ),
        }

    def one_edit(
        self, words: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return rows of query and matched word ids that differ by one edit in ``[start, stop)``.

        An edit is a substitution or deletion. Only the last of a run of equal characters can be
        deleted, so each pair has a unique edit position. The range must lie within one half of the
        word.
        """
        start = self._starts[words] + start
        last = self._starts[words] + stop - 1
        in_right_half = start >= self._starts[words] + self.lengths[words] // 2
        return np.hstack(
            [
                self._search(
                    words[in_right_half],
                    start[in_right_half],
                    last[in_right_half],
                    _RIGHT,
                ),
                self._search(
                    words[~in_right_half],
                    last[~in_right_half],
                    start[~in_right_half],
                    _LEFT,
                ),
            ]
        )

    def _search(
        self, words: np.ndarray, start: np.ndarray, end: np.ndarray, side: int
    ) -> np.ndarray:
        """Match exactly behind ``start``, then extend to ``side`` with one edit up to ``end``."""
        exact = np.zeros((5, len(words)), np.int64)
        exact[_SEARCH], exact[_AT], exact[_SIZE] = (
            range(len(words)),
            start - side,
            len(self._text),
        )
        exact = self._through_delimiter(exact, -side)
        exact[_AT] = start[exact[_SEARCH]]
        edited = [exact[:, :0]]
        while exact.size:
            # An interval of size 1 contains only the query word itself.
            exact = exact[
                :, (exact[_SIZE] > 1) & (exact[_AT] != end[exact[_SEARCH]] + side)
            ]
            query_symbols = self._text[exact[_AT]]
            state_ids, symbol = self._beside[side].symbols_in(
                exact[_RANK[side]], exact[_SIZE]
            )
            differs = (symbol != query_symbols[state_ids]) & (symbol != _DELIMITER)
            deletions = exact[:, query_symbols != self._text[exact[_AT] + 1]]
            deletions[_AT] += side
            edited += [
                deletions,
                self._extend(exact[:, state_ids[differs]], side, symbol[differs]),
            ]
            exact = self._extend(exact, side, query_symbols)
        matches = self._through_delimiter(np.hstack(edited), side)
        return np.vstack(
            [words[matches[_SEARCH]], self._word_at_rank[matches[_RANK[_LEFT]]]]
        )

    def _through_delimiter(self, states: np.ndarray, side: int) -> np.ndarray:
        """Extend states through the word delimiter on ``side``, keeping only exact matches."""
        completed = [states[:, :0]]
        while states.size:
            states = self._extend(states, side, self._text[states[_AT]])
            is_complete = self._text[states[_AT] - side] == _DELIMITER
            completed.append(states[:, is_complete])
            states = states[:, ~is_complete]
        return np.hstack(completed)

    def _extend(self, states: np.ndarray, side: int, symbols: np.ndarray) -> np.ndarray:
        """Extend each pattern by one symbol on ``side`` and drop states with no matches."""
        rank, size, smaller = self._beside[side].narrow(
            states[_RANK[side]], states[_SIZE], symbols
        )
        matched = np.flatnonzero(size)
        states = states.take(matched, axis=1)
        states[_AT] += side
        states[_SIZE], states[_RANK[side]] = size[matched], rank[matched]
        states[_RANK[-side]] += smaller[matched]
        return states


class _WaveletMatrix:
    """A Burrows-Wheeler transform stored as a wavelet matrix to support any alphabet size."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._to_rank = lengths_to_offsets(np.bincount(symbols))
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._levels.append((bit, lengths_to_offsets(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        starts = run_starts(symbols)
        self._to_rank[symbols[starts]] -= starts

    def narrow(self, rank: np.ndarray, size: np.ndarray, symbols: np.ndarray) -> tuple:
        """Narrow each interval by its symbol; return its rank, size and smaller-symbol count."""
        bounds = np.vstack([rank, rank + size])
        smaller = np.zeros_like(size)
        for bit, zeros in self._levels:
            zeros_before = zeros[bounds]
            is_one = symbols >> bit & 1 == 1
            smaller += (zeros_before[1] - zeros_before[0]) * is_one
            bounds = np.where(is_one, bounds - zeros_before + zeros[-1], zeros_before)
        return bounds[0] + self._to_rank[symbols], bounds[1] - bounds[0], smaller

    def symbols_in(
        self, rank: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's distinct symbols, as arrays of interval indices and symbols."""
        bounds = np.vstack([rank, rank + size])
        interval_ids = np.arange(len(size))
        symbols = np.zeros_like(size)
        for bit, zeros in self._levels:
            zeros_before = zeros[bounds]
            bounds = np.hstack([zeros_before, bounds - zeros_before + zeros[-1]])
            non_empty = bounds[0] < bounds[1]
            bounds = bounds[:, non_empty]
            interval_ids = np.tile(interval_ids, 2)[non_empty]
            symbols = np.concatenate([symbols, symbols | 1 << bit])[non_empty]
        return interval_ids, symbols


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a circular text's suffix array by prefix doubling. All rotations must be distinct."""
    ranks, prefix_length = text, 1
    while True:
        pairs = ranks * len(text) + np.roll(ranks, -prefix_length)
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(text):
            return np.argsort(ranks)
        prefix_length *= 2
