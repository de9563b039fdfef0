"""Exact set similarity join within a single tile (Wang, Qin, Lin, Zhang and Chang, VLDB 2017).

Each set is represented by its size and the tokens it shares with any other set, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from hearthbook.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as the fraction ``above / below`` to avoid rounding errors."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> Threshold:
        """Create a threshold from a decimal similarity such as 0.85."""
        fraction = Fraction(similarity).limit_denominator(10**6)
        if not 0 < fraction <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any matching set, which is also that set's minimum size."""
        return -(-sizes * self.above // self.below)

    def needed_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap required for two sets of these sizes to meet the threshold."""
        return -(-(sizes + other_sizes) * self.above // (self.above + self.below))

    def largest_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set with the given overlap."""
        return overlaps * (self.above + self.below) // self.above - sizes


class Tile:
    """Inverted indexes over a batch of sets: all tokens for overlap counts, prefixes for probing.

    Each prefix posting list is split into blocks by set size, and each block is sorted by the
    token's position in the set. Once an entry's position is too late to reach the required overlap,
    the same holds for all later entries, so the rest of the block is skipped.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: pa.ListArray, threshold: Threshold
    ) -> None:
        self.sizes, self.threshold = sizes, threshold
        self.lengths = list_lengths(tokens)
        self._offsets = lengths_to_offsets(self.lengths)
        self._codes = (
            tokens.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        set_ids = owners(self.lengths)
        self._list_lengths = np.bincount(self._codes)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._holders = set_ids[np.argsort(self._codes)]

        self._radix = sizes.max() + 1
        n_remaining = self._offsets[set_ids + 1] - np.arange(len(set_ids))
        in_prefix = n_remaining >= threshold.least_overlap(sizes)[set_ids]
        set_ids = set_ids[in_prefix]
        block_keys = self._codes[in_prefix] * self._radix + sizes[set_ids]
        positions = sizes[set_ids] - n_remaining[in_prefix]
        order = np.lexsort((positions, block_keys))
        self._entries = set_ids[order]
        self._block_starts = run_starts(block_keys[order])
        self._block_keys = block_keys[order][self._block_starts]
        block_ids = owners(np.diff(self._block_starts, append=len(order)))
        self._entry_keys = block_ids * self._radix + positions[order]

    def tokens(self, set_id: int) -> np.ndarray:
        """Return a set's tokens as dictionary codes local to this tile."""
        return self._codes[self._offsets[set_id] : self._offsets[set_id + 1]]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the sets that pass the prefix, length and positional filters for this set."""
        size = self.sizes[set_id]
        threshold = self.threshold
        min_overlap = threshold.least_overlap(size)
        n_remaining = np.arange(self.lengths[set_id], min_overlap - 1, -1)
        prefix_keys = self.tokens(set_id)[: len(n_remaining)] * self._radix
        max_sizes = np.minimum(
            threshold.largest_partner(size, n_remaining), self._radix - 1
        )
        first_blocks = np.searchsorted(self._block_keys, prefix_keys + min_overlap)
        block_ids = concat_ranges(
            first_blocks,
            np.searchsorted(self._block_keys, prefix_keys + max_sizes, "right")
            - first_blocks,
        )
        candidate_sizes = self._block_keys[block_ids] % self._radix
        max_positions = candidate_sizes - threshold.needed_overlap(
            size, candidate_sizes
        )
        starts = self._block_starts[block_ids]
        stops = np.searchsorted(
            self._entry_keys, block_ids * self._radix + max_positions, "right"
        )
        return self._entries[concat_ranges(starts, stops - starts)]

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        posting_idx = concat_ranges(
            self._list_starts[tokens], self._list_lengths[tokens]
        )
        return np.bincount(self._holders[posting_idx], minlength=len(self.sizes))

    def derived_overlaps(
        self, set_id: int, base_id: int, base_overlaps: np.ndarray
    ) -> np.ndarray:
        """Derive a set's overlaps from a base set's, reading postings only for differing tokens."""
        set_tokens = self.tokens(set_id)
        base_tokens = self.tokens(base_id)
        added = set_tokens[np.isin(set_tokens, base_tokens, invert=True, kind="table")]
        removed = base_tokens[
            np.isin(base_tokens, set_tokens, invert=True, kind="table")
        ]
        return base_overlaps + self.overlaps(added) - self.overlaps(removed)


def find_spanning_edges(tile: Tile, components: np.ndarray) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over the ``components`` linked by similar sets.

    Sets in the same component are already connected, so there are fewer edges than sets.
    """
    components = components.copy()
    edges: list[tuple[int, int]] = []
    max_edges = len(np.unique(components)) - 1
    for set_id, overlaps in _answers(tile, components):
        is_similar = overlaps >= tile.threshold.needed_overlap(
            tile.sizes[set_id], tile.sizes
        )
        to_merge = components[is_similar & (components != components[set_id])]
        if len(to_merge):
            edges += [
                (int(components[set_id]), other)
                for other in np.unique(to_merge).tolist()
            ]
            components[np.isin(components, to_merge)] = components[set_id]
        if len(edges) == max_edges:
            break
    return edges


def _answers(tile: Tile, components: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and overlap counts of each set that may match outside its component.

    The caller may merge ``components`` in place during iteration. Once a set has been probed, the
    overlaps of closely related sets are derived incrementally from its own, without probing them.
    """
    pending = np.ones(len(components), bool)
    for set_id in np.argsort(tile.sizes - tile.lengths, kind="stable").tolist():
        if not pending[set_id]:
            continue
        pending[set_id] = False
        if (components[tile.candidates(set_id)] == components[set_id]).all():
            continue
        overlaps = tile.overlaps(tile.tokens(set_id))
        yield set_id, overlaps
        symmetric_diff_sizes = tile.lengths + tile.lengths[set_id] - 2 * overlaps
        for related_id in np.flatnonzero(
            pending & (2 * symmetric_diff_sizes < tile.lengths)
        ).tolist():
            pending[related_id] = False
            yield related_id, tile.derived_overlaps(related_id, set_id, overlaps)
