"""Bin packing of a length histogram using the configuration LP (Gilmore and Gomory, 1961).

A configuration lists the item lengths packed into one sequence. The linear program chooses how
many times to use each configuration to cover all items with the fewest sequences. Its size depends
only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from itertools import chain

import numpy as np

from hearthbook.llm.arrays import owners

# Item lengths in descending order.
Configuration = tuple[int, ...]

# Scales a configuration's relative profit in each multiplicative weight update.
_WEIGHT_LEARNING_RATE = 30.0

# Prices adjust slowly to unmet demand; a rate near 1 / _WEIGHT_LEARNING_RATE would oscillate.
_PRICE_LEARNING_RATE = 0.005

_STEPS_PER_PRICING = 30
_CONVERGENCE_STEPS = 300

# New configurations together cover at most this share of the demand for any length.
_ENTERING_SHARE = 0.05

# Prune a configuration once its weight is below this share of the demand for its rarest length.
_LEAVING_SHARE = 1e-5

# Rounding thresholds to try; fractional weights at or above the threshold are rounded up.
_ROUND_UP_THRESHOLDS = (0.1, 0.3, 0.5, 0.7, 1.0)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, pricings: int = 40
) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly the items in ``histogram``."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    if not histogram:
        return {}
    weights = solve_relaxation(histogram, capacity, pricings)
    plans = (
        _round_solution(weights, histogram, capacity, t) for t in _ROUND_UP_THRESHOLDS
    )
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, pricings: int
) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights, returning fractional sequence counts.

    Each length has a dual price. A configuration's weight increases if its items' total price
    exceeds the cost of one sequence, and decreases if it is lower. An under-covered length rises in
    price and boosts the configurations that contain it. Every few steps, column generation solves a
    knapsack over the prices to add the highest-value configuration for each length.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    has_demand = demand > 0
    capacity_share = np.arange(capacity + 1) / capacity
    prices = capacity_share * has_demand
    pool: dict[Configuration, float] = {}
    for steps in [_STEPS_PER_PRICING] * (pricings - 1) + [_CONVERGENCE_STEPS]:
        min_demand = {config: min(map(histogram.get, config)) for config in pool}
        pool = {
            config: w
            for config, w in pool.items()
            if w >= _LEAVING_SHARE * min_demand[config]
        }
        best_configs = find_best_configurations(prices, np.flatnonzero(has_demand))
        new_configs = [config for config in best_configs if config not in pool]
        counts = Counter(chain.from_iterable(new_configs))
        for config in new_configs:
            pool[config] = _ENTERING_SHARE * min(
                histogram[size] / counts[size] for size in config
            )
        item_lengths = np.fromiter(chain.from_iterable(pool), np.int64)
        config_ids = owners(np.array(list(map(len, pool))))
        weights = np.array(list(pool.values()))
        for _ in range(steps):
            profit = np.bincount(config_ids, prices[item_lengths]) - 1
            weights *= np.exp(_WEIGHT_LEARNING_RATE * np.minimum(profit, 1))
            coverage = np.bincount(item_lengths, weights[config_ids], capacity + 1)
            adjustment = capacity_share * np.log((demand + 1e-9) / (coverage + 1e-9))
            adjustment = np.maximum(adjustment, -prices / _PRICE_LEARNING_RATE)
            prices += _PRICE_LEARNING_RATE * adjustment
            weights *= np.exp(np.bincount(config_ids, adjustment[item_lengths]))
        pool = dict(zip(pool, weights.tolist()))
    return pool


def find_best_configurations(
    prices: np.ndarray, lengths: np.ndarray
) -> list[Configuration]:
    """Return the highest-value configuration containing each of ``lengths`` (sorted ascending).

    A single unbounded-knapsack table gives the best packing for every size up to the capacity.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for space in range(lengths[0], capacity + 1):
        candidates = lengths[: np.searchsorted(lengths, space, "right")][::-1]
        totals = best_value[space - candidates] + prices[candidates]
        best_idx = totals.argmax()
        best_value[space], last_item[space] = totals[best_idx], int(
            candidates[best_idx]
        )
    configs = []
    for length in lengths.tolist():
        items, space = [length], capacity - length
        while last_item[space]:
            items.append(last_item[space])
            space -= last_item[space]
        configs.append(tuple(sorted(items, reverse=True)))
    return configs


def _round_solution(
    weights: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    threshold: float,
) -> dict[Configuration, int]:
    """Allocate the weights' integer parts, then round up large fractions while items remain."""
    remaining = dict(histogram)
    plan: Counter[Configuration] = Counter()
    at_least_one = sorted(
        ((w, key) for key, w in weights.items() if w >= 1), reverse=True
    )
    fractions = sorted(((w % 1, key) for key, w in weights.items()), reverse=True)
    for w, config in (
        *at_least_one,
        *((1, key) for frac, key in fractions if frac >= threshold),
    ):
        required = Counter(config)
        num_seqs = min(
            int(w), *(remaining[length] // count for length, count in required.items())
        )
        plan[config] += num_seqs
        for length, count in required.items():
            remaining[length] -= num_seqs * count
    return _pack_best_fit(+plan, remaining, capacity)


def _pack_best_fit(
    plan: Mapping[Configuration, int], remaining: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Pack the items remaining after rounding using best-fit decreasing."""
    by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    for config, num_seqs in plan.items():
        by_free_space[capacity - sum(config)].append((config, num_seqs))
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            free = next(
                (free for free in range(length, capacity) if by_free_space[free]),
                capacity,
            )
            config, num_seqs = (
                by_free_space[free].pop() if free < capacity else ((), count)
            )
            per_seq = min(free // length, count)
            num_filled = min(num_seqs, count // per_seq)
            by_free_space[free - per_seq * length].append(
                (config + (length,) * per_seq, num_filled)
            )
            if config and num_filled < num_seqs:
                by_free_space[free].append((config, num_seqs - num_filled))
            count -= per_seq * num_filled
    packed: Counter[Configuration] = Counter()
    for config, num_seqs in chain.from_iterable(by_free_space):
        packed[tuple(sorted(config, reverse=True))] += num_seqs
    return dict(packed)
