"""Brute-force reference implementations of the operators, and test data generators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_connected_components(edges: Iterable[tuple[str, str]]) -> set[frozenset[str]]:
    """Return the connected components with at least two nodes."""
    components: dict[str, frozenset[str]] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "AB 1é茶🍜"
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def generate_descriptions(
    rng: random.Random, count: int, most_edits: int = 4
) -> list[str]:
    """Generate synthetic descriptions: duplicates, near-duplicates, empty and very long strings."""
    templates = [
        "",
        "AB",
        "CAFE 12",
        "cafe 12",
        "FUEL STOP #0042",
        "茶屋 🍜",
        "PAY " * 16,
        "REF AB " * 21,
    ]
    return [
        apply_random_edits(rng, rng.choice(templates), rng.randint(0, most_edits))
        for _ in range(count)
    ]
