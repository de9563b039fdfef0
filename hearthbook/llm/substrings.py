"""Deduplicate long substrings across documents, using De Bruijn graph compaction.

Every window of k words is an edge of a De Bruijn graph, and a text is a walk through it.

1. Identical windows have the same minimiser (Roberts et al., 2004), and many windows share one.
   Only passages whose minimisers occur in at least two documents are added to the graph, once each.
   Only a walk's first traversal of a cycle is added; later ones are kept or removed along with it.
2. An edge is repeated if at least two documents use it. Joining each edge to its predecessor finds
   the nodes where no walk branches, starts or ends; the remaining nodes delimit the paths.
3. Each path has source coordinates: the position of its earliest walk. Joining path endpoints to
   their occurrences finds where a walk starts or stops matching its source. A walk that follows the
   same sequence of paths as its source remains one span, however many other copies branch off.
4. The words of each span and its source are read back and hashed. A span is a duplicate only if its
   digest matches that of a span in an earlier document, so edge hash collisions cannot cause false
   removals.

All counting is pre-aggregated, and only one document's spans are ever collected into a row.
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
from hearthbook.llm.bloom import bloom_join
from hearthbook.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_document_results,
    select_keyed_texts,
)
from hearthbook.llm.words import Words
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.operators.ordered import number_rows
from hearthbook.session import materialise, tidy

_SPAN_SCHEMA = "doc_id LONG, text_key LONG, start INT, stop INT, digest BINARY"

# Longer passages are split, which bounds the number of spans other documents can look up in one.
_PASSAGE_WINDOWS = 1024

# ``place`` is a global position: ``passage_id`` times this stride, plus the offset in the passage.
# Positions from different passages are never adjacent.
_POSITIONS_PER_PASSAGE = 2 * _PASSAGE_WINDOWS


@tidy
def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in an earlier document.

    Earlier means a smaller ``doc_id``, so repeats within one document are kept. Windows are matched
    against the original input. Words are split on ASCII whitespace and compared exactly. A word is
    removed with its trailing whitespace, and the rest of the text is unchanged. Every row is
    returned with the remaining ``text``, ``n_words`` and ``n_removed``; other columns pass through
    unless they have one of these names.

    Null, empty and short texts are unchanged, and texts may have any length. Rows with a null id
    are excluded from matching. Rows that share an id, identical or not, are never deduplicated
    against each other. Empty input gives empty output.
    """
    spans_by_doc = (
        repeated_spans(docs, window)
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))
    )
    joined, cuts_col = join_document_results(docs, materialise(spans_by_doc), "cuts")
    schema = "text STRING, n_words LONG, n_removed LONG"
    return with_batch_columns(
        joined, ["text", cuts_col], partial(_remove_spans, window), schema
    ).drop(cuts_col)


@tidy
def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the spans that ``remove_repeated_spans`` removes, each with an earlier occurrence.

    A span is the zero-based word range ``[start, stop)`` of the text identified by ``doc_id`` and
    its hash ``text_key``. It matches the words starting at ``source_start`` in ``source_doc_id``.
    Spans may overlap. A window that repeats within a text is reported at its first occurrence.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    passages = materialise(_find_candidate_passages(texts, window))
    earliest = passages.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    numbered = number_rows(earliest, [], ["doc_id", "digest"], "passage_id")
    originals = materialise(passages.join(numbered, ["digest", "doc_id"]))

    occurrences = flat_map(
        originals.select("passage", "passage_id", "doc_id"),
        partial(_build_edges, window),
        "edge LONG, previous LONG, next LONG, doc_id LONG, place LONG",
    )
    walks = materialise(
        _find_repeated_walks(occurrences, _find_path_endpoints(occurrences))
    )

    spans = materialise(_resolve_walk_spans(originals, walks, window)).unionByName(
        passages.drop("passage")
    )
    sources = spans.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    source_columns = ("source.doc_id AS source_doc_id", "source.start AS source_start")
    return (
        salted_lookup_join(spans, sources, "digest", spread_by=["doc_id"])
        .filter("doc_id > source.doc_id")
        .selectExpr(*DOCUMENT_KEY_COLUMNS, "start", "stop", *source_columns)
    )


@tidy
def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Find the maximal runs of windows whose minimisers all occur in another document as well."""
    runs = materialise(
        flat_map(
            texts.select("text", "doc_id"),
            partial(_find_minimiser_runs, window),
            "minimiser LONG, doc_id LONG, start INT, stop INT",
        )
    )
    minimisers = runs.groupBy("minimiser").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared")
    )
    candidates = (
        salted_lookup_join(
            runs, minimisers.filter("shared"), "minimiser", "left_semi", ["doc_id"]
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    )
    return flat_map(
        bloom_join(texts, materialise(candidates), ["doc_id"]).select(
            "text", "runs", *DOCUMENT_KEY_COLUMNS
        ),
        partial(_extract_passages, window),
        f"{_SPAN_SCHEMA}, passage BINARY",
    )


@tidy
def _find_path_endpoints(occurrences: DataFrame) -> DataFrame:
    """Find the first edge (``is_head``) and the last edge of each repeated non-branching path.

    An edge continues a path if it always has the same predecessor and both are equally frequent,
    since every walk through one then includes the other. Each endpoint has the ``source`` position
    of its earliest walk, and ``along``, the adjacent endpoint of another path on that walk, if any.
    """
    edges = materialise(
        occurrences.groupBy("edge")
        .agg(
            F.expr("count(*) AS times"),
            F.expr(
                "if(min(previous) = max(previous), min(previous), ~edge) AS previous"
            ),
            F.expr("min(place) AS source"),
            F.expr("min(doc_id) < max(doc_id) AS repeated"),
        )
        .filter("repeated")
        .drop("repeated")
    )
    incoming = edges.selectExpr("edge AS node", "times", "(edge, source) AS tail")
    outgoing = edges.selectExpr("previous AS node", "times", "(edge, source) AS head")
    junction_window = "OVER (PARTITION BY if(is_head, source, source + 1))"
    adjacent_endpoint = f"if(count(*) {junction_window} = 2, edge ^ bit_xor(edge) {junction_window}, NULL)"
    return materialise(
        incoming.join(outgoing, ["node", "times"], "full")
        .filter("head IS NULL OR tail IS NULL")
        .selectExpr(
            "inline(array(coalesce(head, tail)))", "head IS NOT NULL AS is_head"
        )
        .withColumn("along", F.expr(adjacent_endpoint))
    )


def _find_repeated_walks(occurrences: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return ``place``, ``source`` and ``windows`` for each maximal walk that repeats another."""
    return (
        bloom_join(occurrences, endpoints, ["edge"])
        .filter("along IS DISTINCT FROM if(is_head, previous, next)")
        .groupBy(F.expr(f"place DIV {_POSITIONS_PER_PASSAGE}"))
        .agg(
            F.expr(
                "sort_array(collect_set((place, source)) FILTER (WHERE is_head)) AS head"
            ),
            F.expr("sort_array(collect_set(place) FILTER (WHERE NOT is_head)) AS tail"),
        )
        .selectExpr("inline(arrays_zip(head, tail))")
        .selectExpr("head.*", "int(tail - head.place + 1) AS windows")
        .filter("source < place")
    )


def _resolve_walk_spans(
    passages: DataFrame, walks: DataFrame, window: int
) -> DataFrame:
    """Return the span and digest of each walk and of its source."""
    requested_spans = (
        walks.selectExpr("explode(array(place, source)) AS place", "windows")
        .groupBy(F.expr(f"place DIV {_POSITIONS_PER_PASSAGE} AS passage_id"))
        .agg(
            F.expr(
                f"collect_set((place % {_POSITIONS_PER_PASSAGE} AS position, windows)) AS wanted"
            )
        )
    )
    return flat_map(
        passages.join(requested_spans, "passage_id").select(
            "passage", "wanted", "start", *DOCUMENT_KEY_COLUMNS
        ),
        partial(_hash_walks, window),
        _SPAN_SCHEMA,
    )


def _find_minimiser_runs(window: int, texts: pa.Array, doc_ids: pa.Array) -> tuple:
    """Find runs of consecutive windows with the same minimiser (lowest n-gram hash)."""
    words = Words(texts)
    ngram_size = max(2 * window // 5, 1)
    min_hashes = words.run_hashes(np.arange(len(words) - ngram_size + 1), ngram_size)
    n_covered = ngram_size
    while n_covered < window:
        step = min(n_covered - ngram_size + 1, window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    text_idx, start_idx = words.windows(window)
    minimisers = min_hashes[start_idx].view(np.int64)
    run_starts = arrays.run_starts(text_idx, minimisers)
    start = start_idx[run_starts] - words.offsets[text_idx[run_starts]]
    stop = start + np.diff(run_starts, append=len(start_idx))
    return minimisers[run_starts], doc_ids.take(text_idx[run_starts]), start, stop


def _extract_passages(
    window: int, texts: pa.Array, runs: pa.Array, *document: pa.Array
) -> tuple:
    words = Words(texts)
    text_idx, start_idx = words.windows(window)
    is_candidate = _build_span_mask(words, runs)[start_idx]
    text_idx, start_idx = text_idx[is_candidate], start_idx[is_candidate]
    is_first = _find_first_occurrences(words, text_idx, start_idx, window) == np.arange(
        len(start_idx)
    )
    text_idx, start_idx = text_idx[is_first], start_idx[is_first]
    run_starts = arrays.run_starts(text_idx, start_idx - np.arange(len(start_idx)))
    positions = arrays.concat_ranges(0, np.diff(run_starts, append=len(start_idx)))
    passage_starts = np.flatnonzero(positions % _PASSAGE_WINDOWS == 0)
    lengths = np.diff(passage_starts, append=len(start_idx)) + window - 1
    text_idx, start_idx = text_idx[passage_starts], start_idx[passage_starts]
    passages = [
        b" ".join(bytes(raw).split())
        for raw in words.slices(start_idx, start_idx + lengths)
    ]
    start = start_idx - words.offsets[text_idx]
    digests = list(map(xxh3_128_digest, passages))
    return (
        *(key.take(text_idx) for key in document),
        start,
        start + lengths,
        digests,
        passages,
    )


def _build_edges(
    window: int, passages: pa.Array, passage_ids: pa.Array, doc_ids: pa.Array
) -> tuple:
    """Build one edge per window, with ``~edge`` as the no-edge sentinel at passage boundaries."""
    words = Words(passages)
    passage_idx, start_idx = words.windows(window)
    edges = words.run_hashes(start_idx, window).view(np.int64)
    position = start_idx - words.offsets[passage_idx]
    previous_edges = np.where(position == 0, ~edges, np.roll(edges, 1))
    next_edges = np.where(
        position + window == words.counts[passage_idx], ~edges, np.roll(edges, -1)
    )
    global_positions = (
        passage_ids.to_numpy()[passage_idx] * _POSITIONS_PER_PASSAGE + position
    )
    return (
        edges,
        previous_edges,
        next_edges,
        doc_ids.take(passage_idx),
        global_positions,
    )


def _hash_walks(
    window: int,
    passages: pa.Array,
    wanted: pa.Array,
    starts: pa.Array,
    *document: pa.Array,
) -> tuple:
    words = Words(passages)
    passage_idx = arrays.owners(arrays.list_lengths(wanted))
    walk_start, n_windows = (field.to_numpy() for field in wanted.flatten().flatten())
    walk_stop = walk_start + n_windows + window - 1
    batch_offset = words.offsets[passage_idx]
    text_offset = starts.to_numpy()[passage_idx]
    digests = list(
        map(
            xxh3_128_digest,
            words.slices(batch_offset + walk_start, batch_offset + walk_stop),
        )
    )
    return (
        *(key.take(passage_idx) for key in document),
        text_offset + walk_start,
        text_offset + walk_stop,
        digests,
    )


def _find_first_occurrences(
    words: Words, text_idx: np.ndarray, start_idx: np.ndarray, window: int
) -> np.ndarray:
    """Map each given window to the index of the first identical given window in the same text."""
    indices = np.arange(len(start_idx))
    if not len(start_idx):
        return indices
    keys = words.run_hashes(start_idx, window) + arrays.mix64(
        text_idx.astype(np.uint64)
    )
    _, first_idx, group_idx = np.unique(keys, return_index=True, return_inverse=True)
    duplicates = np.flatnonzero(first_idx[group_idx] != indices)
    originals = first_idx[group_idx[duplicates]]
    is_match = text_idx[duplicates] == text_idx[originals]
    for offset in range(window):
        is_match &= (
            words.hashes[start_idx[duplicates] + offset]
            == words.hashes[start_idx[originals] + offset]
        )
    indices[duplicates[is_match]] = originals[is_match]
    return indices


def _remove_spans(window: int, texts: pa.Array, cuts: pa.Array) -> tuple:
    words = Words(texts)
    text_idx, start_idx = words.windows(window)
    has_cuts = (arrays.list_lengths(cuts) > 0)[text_idx]
    text_idx = text_idx[has_cuts]
    start_idx = start_idx[has_cuts]
    in_span = _build_span_mask(words, cuts, short_by=window - 1)[start_idx]
    dup_starts = start_idx[
        in_span[_find_first_occurrences(words, text_idx, start_idx, window)]
    ]
    removed = np.flatnonzero(
        arrays.build_range_mask(len(words), dup_starts, dup_starts + window)
    )
    text_idx = np.searchsorted(words.offsets, removed, "right") - 1
    next_word_starts = np.append(words.starts, len(words.data))[removed + 1]
    lengths = (
        np.minimum(next_word_starts, words.text_offsets[text_idx + 1])
        - words.starts[removed]
    )
    n_removed = np.bincount(text_idx, minlength=len(texts))
    offset_shifts = arrays.lengths_to_offsets(lengths)[
        arrays.lengths_to_offsets(n_removed)
    ]
    remaining_bytes = np.delete(
        words.data, arrays.concat_ranges(words.starts[removed], lengths)
    )
    remaining_texts = arrays.pack_bytes(
        remaining_bytes, words.text_offsets - offset_shifts
    )
    return pc.if_else(texts.is_valid(), remaining_texts, None), words.counts, n_removed


def _build_span_mask(
    words: Words, spans: pa.ListArray, short_by: int = 0
) -> np.ndarray:
    """Flag the words in each ``(start, stop)`` span of a text, except its last ``short_by``."""
    text_idx = arrays.owners(arrays.list_lengths(spans))
    start, stop = (
        words.offsets[text_idx]
        + np.minimum(bound.to_numpy() - trim, words.counts[text_idx])
        for bound, trim in zip(spans.flatten().flatten(), (0, short_by))
    )
    return arrays.build_range_mask(len(words), start, stop)
