"""Vectorised word splitting and hashing for a batch of texts, with no per-word Python objects."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from hearthbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    unpack_bytes,
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Flag the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, indexed across the whole batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``offsets[t]`` and byte offset ``text_offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = unpack_bytes(texts)
        self.solid = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.solid[1:] & self.solid[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.solid & ~continues_word[:-1])
        self.stops = np.flatnonzero(self.solid & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(
            byte_offsets: np.ndarray, n_remaining: np.ndarray
        ) -> np.ndarray:
            chunks = (
                uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            return mix64(mix64(chunks) + n_remaining.astype(np.uint64) * _BASE)

        lengths = self.stops - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_words] += row_sums(extra_hashes, lengths_to_offsets(n_extra_chunks))
        return hashes

    def run_hashes(
        self, start_idx: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of each run of consecutive words, in O(1) per run."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_idx + lengths] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return owners(counts), concat_ranges(self.offsets[:-1], counts)

    def slices(self, start_idx: np.ndarray, stop_idx: np.ndarray) -> list[memoryview]:
        """Return the bytes spanned by each word range ``[start_idx, stop_idx)``."""
        data = self.data.data
        bounds = zip(self.starts[start_idx].tolist(), self.stops[stop_idx - 1].tolist())
        return [data[start:stop] for start, stop in bounds]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), _BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self), _INVERSE_BASE, np.uint64))
