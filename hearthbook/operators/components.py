"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.session import materialise_with_count

# Each new random node order shrinks any graph by a constant factor. Reusing an order for a few
# iterations also fully contracts stars and other shallow graphs, regardless of their size.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by an edge ``(a, b)``.

    A component is identified by one of its nodes. Each iteration merges every node into its
    neighbour with the lowest hash, until no edges remain. The iteration count is logarithmic in
    the graph size, and high-degree nodes are partially aggregated before the shuffle.
    """
    mappings = []
    edges, edge_count = materialise_with_count(_to_simple_graph(edges))
    while edge_count:
        mapping = _find_min_neighbours(edges, len(mappings) // _STEPS_PER_ORDER)
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges.withColumnRenamed(endpoint, "node"), mapping, "node"
            )
            edges = joined.drop("node").withColumnRenamed("component", endpoint)
        # Materialise the mapping and the remaining edges in one write, which also counts the edges.
        remaining_edges = _to_simple_graph(edges).selectExpr("*", "true AS is_edge")
        combined = remaining_edges.union(mapping.selectExpr("*", "false"))
        checkpoint, edge_count = materialise_with_count(combined, "is_edge")
        edges = checkpoint.filter("is_edge").drop("is_edge")
        mappings.append(
            checkpoint.filter("NOT is_edge").selectExpr("a AS node", "b AS component")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(mapping, final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return lookup_join(df, components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS candidate"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
        .groupBy("node")
        .agg(
            F.expr(
                f"min_by(candidate, (xxhash64({seed}, candidate), candidate)) AS component"
            )
        )
    )
