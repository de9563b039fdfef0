"""Link texts within an edit distance of two, without pairwise comparisons.

Two such texts share a prefix (``head``), a middle and a suffix (``tail``), with a gap of at most
one character on each side of the middle. All texts matching one such pattern are within two edits
of each other, so linking each to the minimum text is enough. Gaps only need to be tried at branch
points: the first where the texts diverge reading forwards, the second where they diverge reading
backwards. A text has few branch points regardless of its length, so the cost is linear in the
number of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join
from hearthbook.session import get_parallelism

# Candidate suffix lengths: the backward branch points, plus those that make the two gaps adjacent.
_TAILS = "array_union(tails, array(size - head, size - head - 1, size - head - 2))"
_GAPS = "inline(array((0, 0), (0, 1), (1, 0), (1, 1))) AS (first_gap, second_gap)"


def link_within_two_edits(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``text`` values at most two edits apart.

    The edges yield the same connected components as the full set of matching pairs.
    """
    patterns = (
        _find_branch_points(texts)
        .selectExpr("text", "length(text) AS size", "tails", "explode(heads) AS head")
        .selectExpr("text", "size", "head", "tails", f"explode({_TAILS}) AS tail")
        .selectExpr(
            "text",
            "size",
            "head",
            "tail",
            "array_contains(tails, tail) AS forked",
            _GAPS,
        )
        .withColumn("middle", F.expr("size - head - first_gap - second_gap - tail"))
        .filter(
            "tail >= 0 AND (middle > 0 AND forked OR middle = 0 AND first_gap >= second_gap)"
        )
        .selectExpr(
            "text",
            "concat_ws(' ', head, tail, left(text, head), "
            "substr(text, head + first_gap + 1, middle), right(text, tail)) AS pattern",
        )
    )
    # A pattern has two wildcard characters, so the alphabet size bounds each window partition.
    window = Window.partitionBy(F.xxhash64("pattern"), "pattern")
    return patterns.select(
        F.col("text").alias("a"), F.min("text").over(window).alias("b")
    ).filter("a != b")


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Find each text's prefix (``heads``) and suffix (``tails``) lengths where another diverges."""
    n_partitions = get_parallelism(texts.sparkSession)
    prefixes = (
        texts.repartition(n_partitions, "text")
        .selectExpr(
            "text", "posexplode(array(text, reverse(text))) AS (backwards, reading)"
        )
        .selectExpr("*", "explode(sequence(0, length(text))) AS taken")
        .selectExpr(
            "text",
            "backwards",
            "taken",
            "xxhash64(backwards, left(reading, taken)) AS path",
            "if(taken = length(text), -1, ascii(substr(reading, taken + 1, 1))) AS next_character",
        )
    )
    # A hash collision can only add a branch point, which costs a few patterns but no accuracy.
    branch_points = (
        prefixes.groupBy("path")
        .agg(F.expr("min(next_character) != max(next_character) AS parts"))
        .filter("parts")
    )
    # The empty prefix would be a hot key shared by all texts, so exclude it from the join and
    # always treat it as a branch point.
    return (
        lookup_join(prefixes.filter("taken > 0"), branch_points, "path", "left_semi")
        .select("text", "backwards", "taken")
        .union(texts.selectExpr("text", "explode(array(0, 1))", "0"))
        .repartition(n_partitions, "text")
        .groupBy("text")
        .agg(
            F.expr("collect_list(taken) FILTER (WHERE backwards = 0) AS heads"),
            F.expr("collect_list(taken) FILTER (WHERE backwards = 1) AS tails"),
        )
    )
