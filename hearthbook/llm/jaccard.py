"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Screen for candidates. Matching sets must share several of their smallest hashes, so counting
   those across the corpus prunes most sets with no false negatives.
3. Build a prefix index with tokens ordered rarest first. Matching sets share a prefix token and
   therefore a posting list. Each list's representative (``home``) is its set with the fewest
   unshared tokens.
4. Assign each set to one representative and self-join each partition with ``set_relations``. Large
   partitions are split into slightly overlapping tiles, so a large cluster of near-duplicates is
   connected in linear time.
5. Exhaustively join the posting lists that still span multiple components, in tiles of bounded
   size, skipping pairs within a partition's largest component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hearthbook.llm import arrays
from hearthbook.llm.batches import flat_map, with_batch_columns
from hearthbook.llm.bloom import bloom_join, split_by_filter
from hearthbook.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    get_unique_column_name,
    select_keyed_texts,
)
from hearthbook.llm.set_relations import Threshold, Tile, find_spanning_edges
from hearthbook.llm.words import Words
from hearthbook.operators.components import with_component
from hearthbook.operators.joins import lookup_join
from hearthbook.session import materialise, tidy

# A set's weight is its token count, with this minimum, so tile capacity bounds both tokens and sets.
_MIN_WEIGHT = 2048

# A set's sketch includes at least 1 in this many of the tokens it must share with any match.
_WITNESS_SHARE = 16

# Tiles form a tree with this fan-out, and 1 in this many sets is replicated to its parent tile.
_VISITORS = 16

_ELIGIBLE_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"

# A unique rank for each shared token. The high bits encode frequency, so rare tokens sort first.
_RANK = "shiftleft(least(floor(2 * log2(holders)), 63), 57) + monotonically_increasing_id() AS rank"


@tidy
def jaccard_components(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, tile_sets: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for each row.

    Each document becomes a set of ``shingle``-word shingles, ASCII-lowercased and compared by
    64-bit hash; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is greater than or equal to ``similarity``. ``component_id`` is the smallest id in the connected
    component, and ``text_key`` is the hash of the text. ``tile_sets`` controls task size and does
    not affect the result.

    Null or blank texts have an empty set and never match. Texts may be of any length. Rows with a
    null id never match and get a null component. Duplicate rows each produce an output row. Other
    columns are ignored, and empty input produces empty output.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    threshold = Threshold.of(similarity)
    texts = select_keyed_texts(docs)
    profiles = _screen_candidates(texts, shingle, threshold)
    candidates = profiles.filter("suspect")
    sets = _build_ordered_sets(texts, candidates, shingle, threshold)
    first_ids = candidates.select("set_id", "first_id")
    components = materialise(
        _find_components(sets, threshold, tile_sets).join(first_ids, "set_id")
    )
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    component_ids = lookup_join(components, min_ids, "component").select(
        "set_id", "linked_id"
    )
    return materialise(
        lookup_join(profiles, component_ids, "set_id", "left").selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "n_shingles",
            "coalesce(linked_id, first_id) AS component_id",
        )
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component from ``jaccard_components``.

    All columns pass through. Rows with no words or a null id are kept. Rows with the same id and
    text are deduplicated.
    """
    duplicates = materialise(
        jaccard_components(docs, shingle, similarity)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "component_id")
        .count()
        .filter("count > 1 OR doc_id != component_id")
    )
    key_col = get_unique_column_name(docs, "text_key")
    keys_to_drop = (
        duplicates.filter("doc_id != component_id")
        .select(DOCUMENT_KEY_COLUMNS)
        .toDF("doc_id", key_col)
    )
    candidate_docs, unaffected_docs = split_by_filter(docs, duplicates, "doc_id")
    return unaffected_docs.unionByName(
        candidate_docs.withColumn(key_col, F.xxhash64("text"))
        .dropDuplicates(["doc_id", key_col])
        .join(keys_to_drop.hint("merge"), ["doc_id", key_col], "left_anti")
        .drop(key_col)
    )


@tidy
def _screen_candidates(
    texts: DataFrame, shingle: int, threshold: Threshold
) -> DataFrame:
    """Return each row's ``n_shingles``, ``set_id`` and ``first_id`` (smallest id with that set).

    ``suspect`` flags one row per candidate set: a set that shares enough of its smallest hashes
    to possibly have a match.
    """
    sketches = with_batch_columns(
        texts,
        ["text"],
        partial(_compute_set_sketches, shingle, threshold),
        "n_shingles LONG, signature BINARY, lowest ARRAY<LONG>, spare LONG",
    )
    sketches = materialise(
        sketches.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    eligible = sketches.filter(_ELIGIBLE_FILTER)
    duplicate_signatures = (
        eligible.groupBy("signature")
        .agg(
            *map(
                F.expr,
                (
                    "min(row) AS original",
                    "min(doc_id) AS least_id",
                    "count(*) AS times",
                ),
            )
        )
        .filter("times > 1")
    )
    duplicates = lookup_join(eligible, duplicate_signatures, "signature").select(
        "row", "original", "least_id"
    )
    duplicates = materialise(duplicates)
    unshared_counts = (
        bloom_join(eligible, duplicates.filter("row != original"), ["row"], "left_anti")
        .selectExpr("row", "explode(lowest) AS token")
        .groupBy("token")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    return materialise(
        sketches.join(unshared_counts, "row", "left")
        .join(duplicates, "row", "left")
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "n_shingles",
            "coalesce(original, row) AS set_id",
            "coalesce(least_id, doc_id) AS first_id",
            f"{_ELIGIBLE_FILTER} AND set_id = row AND coalesce(unshared, 0) <= spare AS suspect",
        )
    )


@tidy
def _build_ordered_sets(
    texts: DataFrame, suspects: DataFrame, shingle: int, threshold: Threshold
) -> DataFrame:
    """Return each set's ``size``, shared ``tokens`` (rarest first) and ``prefix`` length."""
    candidate_texts, _ = split_by_filter(texts, suspects, "doc_id")
    set_tokens = materialise(
        flat_map(
            candidate_texts.dropDuplicates(DOCUMENT_KEY_COLUMNS)
            .join(suspects, DOCUMENT_KEY_COLUMNS)
            .select("text", "set_id"),
            partial(_explode_shingle_sets, shingle),
            "set_id LONG, token LONG",
        )
    )
    shared_tokens = (
        set_tokens.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    min_overlap_sql = (
        f"(size * {threshold.above} + {threshold.below - 1}) DIV {threshold.below}"
    )
    return materialise(
        set_tokens.join(materialise(shared_tokens.selectExpr("token", _RANK)), "token")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("tokens"))
        .join(suspects.selectExpr("set_id", "n_shingles AS size"), "set_id")
        .withColumn("prefix", F.expr(f"size(tokens) - {min_overlap_sql} + 1"))
        .filter("prefix > 0")
    )


def _find_components(
    sets: DataFrame, threshold: Threshold, tile_sets: int
) -> DataFrame:
    """Return the connected ``component`` of each ``set_id``."""
    capacity = tile_sets * _MIN_WEIGHT
    prefix_index = materialise(_build_prefix_index(sets, threshold))
    assignments = materialise(_assign_initial_tiles(prefix_index, capacity))
    replicas = assignments.filter(
        f"tile > 0 AND pmod(xxhash64(1, set_id), {_VISITORS}) = 0"
    )
    tiles = assignments.union(
        replicas.withColumn("tile", F.expr(f"(tile - 1) DIV {_VISITORS}"))
    )
    edges = _join_tiles(tiles.withColumn("group", F.col("set_id")), sets, threshold)
    initial_groups = materialise(
        with_component(assignments, "set_id", edges).selectExpr(
            "set_id", "component AS group", "xxhash64(home, tile) AS seat"
        )
    )
    edges = _join_tiles(
        _build_remaining_tiles(prefix_index, initial_groups, capacity), sets, threshold
    )
    return with_component(initial_groups, "group", edges).select("set_id", "component")


def _build_prefix_index(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build an inverted index of prefix tokens, with each posting list's representative set.

    A positional filter keeps only tokens that could be the first one a set shares with a match.
    """
    numerator = threshold.above
    denominator = threshold.below
    postings = sets.selectExpr(
        "set_id",
        "size",
        "size(tokens) AS shared",
        "posexplode(slice(tokens, 1, prefix)) AS (position, token)",
    ).withColumn(
        "reach",
        F.expr(
            f"(shared - position) * {numerator + denominator}L DIV {numerator} - size"
        ),
    )
    token_stats = postings.groupBy("token").agg(
        F.expr("count(*) AS length"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS greatest_reach"),
        F.expr("min(named_struct('unshared', size - shared, 'id', set_id)) AS typical"),
    )
    return (
        lookup_join(postings, token_stats.filter("length > 1"), "token")
        .filter("least_size <= reach AND size <= greatest_reach")
        .selectExpr(
            "token", "typical", "set_id", f"greatest(shared, {_MIN_WEIGHT}) AS weight"
        )
    )


def _assign_initial_tiles(prefix_index: DataFrame, capacity: int) -> DataFrame:
    """Assign each set to one partition (``home``) and to a ``tile`` within it."""
    assignments = prefix_index.groupBy("set_id", "weight").agg(
        F.min("typical")["id"].alias("home")
    )
    tile_counts = assignments.groupBy("home").agg(
        F.ceil(F.sum("weight") / capacity).alias("tiles")
    )
    return lookup_join(assignments, tile_counts, "home").selectExpr(
        "set_id", "home", "pmod(xxhash64(set_id), tiles) AS tile"
    )


def _build_remaining_tiles(
    prefix_index: DataFrame, initial_groups: DataFrame, capacity: int
) -> DataFrame:
    """Build tiles covering all pairs in a posting list that may not yet be connected or compared.

    In each partition, the largest group (``settled``) and the remaining sets are hashed into
    separate blocks. The remaining sets take the first ``n_loose`` blocks, and each tile pairs one
    of those with a later block.
    """
    prefix_index = prefix_index.join(initial_groups, "set_id")
    is_unresolved = F.expr(
        "min(group) < max(group) AND min(seat) < max(seat) AS undecided"
    )
    unresolved_tokens = (
        prefix_index.groupBy("token").agg(is_unresolved).filter("undecided")
    )
    members = materialise(
        lookup_join(prefix_index, unresolved_tokens, "token", "left_semi")
        .selectExpr("typical.id AS home", "set_id", "group", "weight")
        .distinct()
    )
    block_counts = (
        members.groupBy("home", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("home")
        .agg(
            F.expr("max((weight, group)).group AS settled"),
            F.expr(f"ceil(max(weight) / {capacity}) AS n_settled"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {capacity}) AS n_loose"),
        )
    )
    remaining_block_sql = "pmod(xxhash64(set_id), n_loose)"
    largest_group_block_sql = "n_loose + pmod(xxhash64(set_id), n_settled)"
    return (
        lookup_join(members, block_counts, "home")
        .selectExpr(
            "*",
            f"if(group = settled, {largest_group_block_sql}, {remaining_block_sql}) AS block",
            "explode(sequence(0, n_loose - 1 + if(group = settled, 0, n_settled))) AS other",
        )
        .filter("block != other")
        .selectExpr(
            "set_id",
            "home",
            "greatest(block, other) * n_loose + least(block, other) AS tile",
            "group",
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Self-join each tile and return edges ``(a, b)`` between groups with matching sets."""

    def join_tile(members: pa.Table) -> pa.Table:
        tile = Tile(
            members["size"].to_numpy(), members["tokens"].combine_chunks(), threshold
        )
        edges = find_spanning_edges(tile, members["group"].to_numpy())
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return (
        tiles.join(sets, "set_id")
        .groupBy("home", "tile")
        .applyInArrow(join_tile, "a LONG, b LONG")
    )


def _build_shingle_sets(shingle: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and the concatenated hashes, sorted within each set."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = arrays.owners(counts)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    hashes = words.run_hashes(starts, widths[text_indices]).view(np.int64)
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    distinct = arrays.run_starts(text_indices, hashes)
    return np.bincount(text_indices[distinct], minlength=len(texts)), hashes[distinct]


def _explode_shingle_sets(shingle: int, texts: pa.Array, set_ids: pa.Array) -> tuple:
    sizes, hashes = _build_shingle_sets(shingle, texts)
    return np.repeat(set_ids.to_numpy(), sizes), hashes


def _compute_set_sketches(shingle: int, threshold: Threshold, texts: pa.Array) -> tuple:
    """Return each set's size, digest, bottom-k sketch and maximum number of unshared sketch hashes.

    The sketch size is the number of hashes a matching set can lack plus a required overlap, so the
    sketch includes at least that many of the smallest common hashes. The sketches of two matching
    sets share at least the smaller set's required overlap.
    """

    def get_sketch_overlap(set_sizes: np.ndarray) -> np.ndarray:
        return -(-threshold.least_overlap(set_sizes) // _WITNESS_SHARE)

    sizes, hashes = _build_shingle_sets(shingle, texts)
    offsets = arrays.lengths_to_offsets(sizes)
    signatures = [
        xxh3_128_digest(set_hashes) for set_hashes in np.split(hashes, offsets[1:-1])
    ]
    min_overlaps = threshold.least_overlap(sizes)
    sketch_sizes = sizes - min_overlaps + get_sketch_overlap(sizes)
    sketches = arrays.pack_lists(
        sketch_sizes, hashes[arrays.concat_ranges(offsets[:-1], sketch_sizes)]
    )
    return sizes, signatures, sketches, sketch_sizes - get_sketch_overlap(min_overlaps)
