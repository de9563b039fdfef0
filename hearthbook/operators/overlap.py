"""Link holders that share at least three items, without generating all pairs for frequent items.

This follows the size-aware overlap join of Deng, Tao and Li (SIGMOD 2018), simplified to produce
enough edges for connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import union_all
from hearthbook.session import materialise


def link_by_three_shared_items(holder_items: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between holders that share at least three items.

    The input has distinct ``(holder, item)`` rows. The edges yield the same connected components
    as the full set of matching pairs.

    Holders are first compared with each item's minimum holder (its hub), which resolves duplicate
    groups of any size. For the remaining items, each holder uses the cheaper of two exact
    strategies: count its overlap with the other holders of those items, or enumerate its item
    triples and link to the minimum holder of each.
    """
    item_stats = (
        holder_items.groupBy("item")
        .agg(F.expr("min(holder) AS hub"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    shared = materialise(lookup_join(holder_items, item_stats, "item"))
    hub_edges = _filter_frequent_pairs(shared.selectExpr("holder AS a", "hub AS b"))

    # Skip items whose holders are all linked to the hub, as they cannot add connectivity.
    hub_pairs = shared.filter("holder != hub").selectExpr(
        "holder AS a", "hub AS b", "item"
    )
    unresolved_items = (
        lookup_join(hub_pairs, hub_edges, ["a", "b"], "left_anti")
        .select("item")
        .distinct()
    )
    unresolved = materialise(lookup_join(shared, unresolved_items, "item", "left_semi"))

    strategies = (
        unresolved.groupBy("holder")
        .agg(F.expr("double(count(*)) AS n"), F.expr("sum(holders) AS partners"))
        .filter("n >= 3")
        .selectExpr("holder", "partners <= n * (n - 1) * (n - 2) / 6 AS counts")
    )
    with_strategy = lookup_join(unresolved, strategies, "holder")
    candidates = lookup_join(
        unresolved.selectExpr("item", "holder AS b"),
        with_strategy.filter("counts").selectExpr("item", "holder AS a"),
        "item",
    )
    return union_all(
        [
            hub_edges,
            _filter_frequent_pairs(candidates),
            _link_by_triples(with_strategy.filter("NOT counts")),
        ]
    )


def _filter_frequent_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("a != b")
        .groupBy("a", "b")
        .count()
        .filter("count >= 3")
        .drop("count")
    )


def _link_by_triples(holder_items: DataFrame) -> DataFrame:
    # These holders have fewer triples than the table has rows, so each collected list is bounded
    # by roughly the cube root of the row count.
    triples = (
        holder_items.groupBy("holder")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("*", "explode(sequence(2, size(items) - 1)) AS third")
        .selectExpr("*", "explode(sequence(1, third - 1)) AS second")
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr(
            "holder AS a", "array(items[first], items[second], items[third]) AS triple"
        )
    )
    hubs = triples.groupBy("triple").agg(
        F.expr("min(a) AS b"), F.expr("count(*) AS holders")
    )
    return lookup_join(triples, hubs.filter("holders > 1"), "triple").select("a", "b")
