"""Exact nearest-neighbour search by edit distance over a persistable, incremental q-gram index.

An index entry holds a distinct text, its q-grams and its earliest examples. Entries depend only on
their own examples, so the index is append-only. Two lower bounds prune nearly all distance
computations (Gravano et al., VLDB 2001):

- Length filter. Entries are grouped into bands of similar length. A query searches its own band
  first, where its k-th nearest example sets a radius, and then only the bands within that radius.
- Count filter. One edit changes at most q of a text's q-grams, so texts sharing too few are pruned.

To bound task size, each band is split into blocks and its queries into salt buckets (``lane``).
Each block and bucket pair is a tile, which returns at most k results per query. Results match a
brute-force search, at the cost of counting a query's q-grams against all entries of the bands
within its radius.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthbook.operators import edit_distance, tiles
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.operators.keyed import top_n_per_key
from hearthbook.session import materialise, materialise_with_count, get_parallelism

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(edit_distance)
cloudpickle.register_pickle_by_value(tiles)

_QUERY_COLUMNS = ["scope", "text", "origin"]

ENTRY_TYPES = {
    **dict.fromkeys(_QUERY_COLUMNS, "STRING"),
    "copies": "ARRAY<STRUCT<seq: BIGINT, label: STRING>>",
    **dict.fromkeys(tiles.GRAM_COLUMNS, "ARRAY<SMALLINT>"),
}

_NEIGHBOURS_SCHEMA = (
    "scope STRING, text STRING, origin STRING, "
    "neighbours ARRAY<STRUCT<distance: INT, seq: BIGINT, text: STRING, label: STRING>>"
)

# Bands are replicated per query bucket, so buckets grow by up to this factor if no core goes idle.
_MAX_TILE_SCALE = 8
_TILES_PER_CORE = 4

_OWN_BAND = "size BETWEEN shortest AND longest"
_OTHER_BAND_IN_RADIUS = (
    f"NOT ({_OWN_BAND}) AND greatest(shortest - size, size - longest) <= radius"
)


@dataclass(frozen=True)
class IndexShape:
    """Target numbers of entries and queries per task. These affect performance, not results.

    When tiles far outnumber cores, a task receives up to eight times as many queries.
    """

    block_size: int = 8192
    queries_per_task: int = 1024


@dataclass(frozen=True)
class GramIndex:
    """A ``k``-nearest-neighbour index over the stored output of :func:`build_index_entries`."""

    entries: DataFrame
    k: int

    @classmethod
    def of(cls, examples: DataFrame, k: int) -> GramIndex:
        """Build a temporary index for the current job."""
        return cls(materialise(build_index_entries(examples, k)), k)

    def additions(self, examples: DataFrame) -> DataFrame:
        """Return entries to append for new ``examples``, skipping texts with k earlier copies."""
        saturated_texts = (
            self.entries.filter(f"size(copies) = {self.k} AND origin IS NULL")
            .groupBy("scope", "text")
            .agg(F.expr("min(array_max(copies.seq)) AS full_at"))
        )
        return (
            build_index_entries(examples, self.k)
            .join(saturated_texts, ["scope", "text"], "left")
            .filter("full_at IS NULL OR array_min(copies.seq) < full_at")
            .drop("full_at")
        )

    def nearest(
        self,
        queries: DataFrame,
        max_distance: int | None = None,
        any_tie: bool = False,
        shape: IndexShape = IndexShape(),
    ) -> DataFrame:
        """Return one row per distinct query that has a match, with its k nearest ``neighbours``.

        Queries need a ``text`` column, and null texts are ignored. An optional ``scope`` restricts
        the search to that scope, and an optional ``origin`` excludes examples of the same origin.

        ``neighbours`` holds ``(distance, seq, text, label)`` in ascending order.

        With ``any_tie``, the search skips candidates that could at best tie for k-th place. The
        distances are the same, but the examples at the largest distance may not be the earliest.
        """
        limit = tiles.NO_LIMIT if max_distance is None else max_distance
        probes = materialise(build_probes(queries, limit))
        matches, has_other_bands = self._search(probes, _OWN_BAND, shape)
        if has_other_bands:
            kth_distance = f"get(neighbours, {self.k - 1}).distance"
            radius = F.expr(f"coalesce({kth_distance} - {int(any_tie)}, {limit})")
            first_pass = materialise(
                _with_grams(self._nearest_of(matches)).withColumn("radius", radius)
            )
            second_pass, _ = self._search(
                first_pass.drop("neighbours"), _OTHER_BAND_IN_RADIUS, shape
            )
            new_matches = second_pass.filter("size(neighbours) > 0")
            matches = self._nearest_of(
                first_pass.select(new_matches.columns).union(new_matches)
            )
        return matches.filter("size(neighbours) > 0").select(
            *queries.columns, "neighbours"
        )

    def nearest_by_block(self, probes: DataFrame) -> DataFrame:
        """Return each probe's k nearest ``neighbours`` in every block of its scope."""
        matches, _ = self._search(probes, "true", IndexShape())
        return matches.filter("size(neighbours) > 0")

    def _search(
        self, queries: DataFrame, band_filter: str, shape: IndexShape
    ) -> tuple[DataFrame, bool]:
        """Find each query's ``neighbours`` in every block of the bands matching ``band_filter``.

        Also returns whether any of these blocks covers only part of its scope.
        """
        with_length = queries.withColumn("size", F.length("text"))
        query_counts = with_length.groupBy("scope", "size", "radius").count()
        candidate_bands = (
            query_counts.join(
                _build_length_bands(self.entries, shape.block_size), "scope"
            )
            .filter(band_filter)
            .groupBy("scope", "shortest", "longest", "blocks")
            .agg(F.expr("sum(count) AS visitors"))
        )
        bands, n_partial = materialise_with_count(
            _with_salt_counts(candidate_bands, shape.queries_per_task),
            f"blocks > 1 OR shortest > 0 OR longest < {tiles.NO_LIMIT}",
        )

        def group_by_tile(
            df: DataFrame, condition: str, salt_col: str, replica_col: str
        ) -> GroupedData:
            n_partitions = get_parallelism(df.sparkSession)
            tile_keys = ["shortest", "block", "lane"]
            # Assign a band's tiles round-robin: they are few and costly, so hashing would cause skew.
            partition_id = F.expr(
                f"int(pmod(hash(scope, shortest) + lane * blocks + block, {n_partitions}))"
            )
            tiled = (
                salted_lookup_join(df, bands, "scope", spread_by=["text"])
                .withColumn("size", F.length("text"))
                .filter(condition)
                .withColumn(
                    salt_col, F.expr(f"pmod(xxhash64(text, origin), {salt_col}s)")
                )
                .withColumn(
                    replica_col, F.expr(f"explode(sequence(0L, {replica_col}s - 1))")
                )
                .select(*df.columns, *tile_keys, partition_id.alias("task"))
            )
            # Re-alias the columns to avoid ambiguity, as both cogroup sides derive from ``bands``.
            aliased = tiled.toDF(*tiled.columns)
            return aliased.repartitionById(n_partitions, "task").groupBy(
                "task", "scope", *tile_keys
            )

        k = self.k

        def search_tile(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return tiles.find_nearest_in_block(query_batch, block, k)

        query_groups = group_by_tile(
            queries, band_filter, salt_col="lane", replica_col="block"
        )
        entry_groups = group_by_tile(
            self.entries, _OWN_BAND, salt_col="block", replica_col="lane"
        )
        return (
            query_groups.cogroup(entry_groups).applyInArrow(
                search_tile, _NEIGHBOURS_SCHEMA
            ),
            n_partial > 0,
        )

    def _nearest_of(self, matches: DataFrame) -> DataFrame:
        """Merge partial results into the k nearest per query, keeping queries with no matches."""
        candidates = matches.select(
            *_QUERY_COLUMNS, F.explode_outer("neighbours").alias("neighbour")
        )
        nearest_first = [F.asc_nulls_last("neighbour.distance"), "neighbour.seq"]
        return (
            top_n_per_key(candidates, _QUERY_COLUMNS, nearest_first, self.k)
            .groupBy(*_QUERY_COLUMNS)
            .agg(F.expr("sort_array(collect_list(neighbour)) AS neighbours"))
        )


def find_nearest_examples(
    queries: DataFrame, examples: DataFrame, k: int, **options
) -> DataFrame:
    """Run :meth:`GramIndex.nearest` against a single-use index of ``examples``."""
    return GramIndex.of(examples, k).nearest(queries, **options)


def build_index_entries(examples: DataFrame, k: int) -> DataFrame:
    """Build one index entry per scope, text and origin.

    An entry's ``copies`` tie on distance, so only the first k can be neighbours and are kept.

    Examples need a ``text``, a unique ``seq`` and a ``label``, and may have a ``scope`` and an
    ``origin``. Null texts are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    entries = (
        top_n_per_key(_with_optional_columns(examples), _QUERY_COLUMNS, ["seq"], k)
        .groupBy(*_QUERY_COLUMNS)
        .agg(
            F.expr("collect_list((seq, label)) AS copies"),
            F.expr("min(seq) AS first_seq"),
        )
    )
    if "origin" in examples.columns:
        entries = top_n_per_key(entries, ["scope", "text"], ["first_seq"], k + 1)
    return _with_grams(entries.select(*_QUERY_COLUMNS, "copies"))


def build_probes(queries: DataFrame, max_distance: int | None) -> DataFrame:
    """Deduplicate queries and add their q-grams and search ``radius``."""
    distinct_queries = (
        _with_optional_columns(queries).select(*_QUERY_COLUMNS).distinct()
    )
    radius = tiles.NO_LIMIT if max_distance is None else max_distance
    return _with_grams(distinct_queries).withColumn("radius", F.lit(radius))


def _with_optional_columns(df: DataFrame) -> DataFrame:
    defaults = {"scope": "'' AS scope", "origin": "CAST(NULL AS STRING) AS origin"}
    missing = [expr for column, expr in defaults.items() if column not in df.columns]
    return df.selectExpr("*", *missing).filter("text IS NOT NULL AND scope IS NOT NULL")


def _with_grams(df: DataFrame) -> DataFrame:
    """Add the hash buckets of each text's q-grams. With padding, n characters give n + 1 q-grams.

    Each occurrence of a repeated q-gram is hashed separately, so repeats must also be matched.
    """
    occurrence = "at - array_position(sorted, gram)"
    buckets = f"transform(sorted, (gram, at) -> pmod(hash(gram, {occurrence}), {tiles.GRAM_CLASSES}))"
    df = df.withColumn("padded", F.expr("concat(' ', text, ' ')"))
    for column, q in tiles.GRAM_COLUMNS.items():
        grams = f"transform(sequence(1, length(padded) - 1), at -> hash(substr(padded, at, {q})))"
        df = df.withColumn("sorted", F.sort_array(F.expr(grams)))
        df = df.withColumn(column, F.expr(buckets).cast(ENTRY_TYPES[column]))
    return df.drop("padded", "sorted")


def _with_salt_counts(bands: DataFrame, min_size: int) -> DataFrame:
    """Replace each band's query count (``visitors``) with its salt bucket count (``lanes``)."""
    target_tiles = _TILES_PER_CORE * bands.sparkSession.sparkContext.defaultParallelism
    ideal_size = bands.agg(F.expr(f"sum(visitors * blocks) / {target_tiles}")).scalar()
    bucket_size = F.least(
        F.greatest(ideal_size, F.lit(min_size)), F.lit(_MAX_TILE_SCALE * min_size)
    )
    return bands.withColumn("lanes", F.ceil(F.col("visitors") / bucket_size)).drop(
        "visitors"
    )


def _build_length_bands(entries: DataFrame, block_size: int) -> DataFrame:
    """Build contiguous ranges covering all text lengths, each with its number of ``blocks``.

    The windows process one row per scope and length, regardless of the number of entries.
    """
    preceding_count = "sum(count) OVER (PARTITION BY scope ORDER BY size) - count"
    next_band_start = "lead(least) OVER (PARTITION BY scope ORDER BY band)"
    return (
        entries.groupBy("scope", F.length("text").alias("size"))
        .count()
        .withColumn("band", F.expr(f"({preceding_count}) DIV {block_size}"))
        .groupBy("scope", "band")
        .agg(F.expr("min(size) AS least"), F.expr("sum(count) AS count"))
        .selectExpr(
            "scope",
            "if(band = 0, 0, least) AS shortest",
            f"coalesce({next_band_start} - 1, {tiles.NO_LIMIT}) AS longest",
            f"greatest(bigint(round(count / {block_size})), 1) AS blocks",
        )
    )
