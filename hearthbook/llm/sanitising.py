"""Redact PII and the terms that could re-identify it (Sánchez and Batet, 2016).

Redacting an address is ineffective if its owner's rare name remains next to it. Each identifier in
the corpus is therefore a protected entity, and the corpus models the attacker's knowledge. An
entity ``e`` has an information content of ``-log p(e)`` bits. A term ``t`` reveals
``log p(e | t) - log p(e)`` of those bits (their pointwise mutual information), and that fraction is
the term's disclosure risk. A high-risk term is generalised, or removed if its generalisation is
also high-risk.

Each term is paired only with the preceding and following identifiers, so the number of pairs is
linear in text length, regardless of how many identifiers a document contains.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm import arrays
from hearthbook.llm.batches import count_keys, flat_map, with_batch_columns
from hearthbook.llm.bloom import bloom_join, split_by_filter
from hearthbook.llm.frames import get_unique_column_name
from hearthbook.llm.identifiers import (
    Span,
    Terms,
    normalise_identifier,
    find_identifiers,
)
from hearthbook.llm.words import Words
from hearthbook.operators.joins import salted_lookup_join
from hearthbook.session import materialise, materialise_with_count, tidy

GENERALISED, REMOVED = "generalised", "removed"

_TEXT = "make_valid_utf8(text)"
_ROW_KEY = "xxhash64(doc_id, text)"

# Sentinel key for the total document count, emitted alongside term and entity counts.
_ANY_DOCUMENT = ""


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for detecting and replacing terms that disclose an entity.

    A term co-occurs with an identifier if it is within ``reach`` terms on either side, with no
    other identifier in between. It is risky if its disclosure risk for any entity is at least
    ``threshold``. A risky term is redacted from every document where it co-occurs with an
    identifier. If it co-occurs with the entity in at least ``established_by`` distinct phrases, it
    is established and is redacted from all other documents too.

    ``broader`` maps lowercase terms to their categories, such as ``{"lyon": "city"}``. Any other
    term is generalised to its first ``stem_length`` characters.
    """

    threshold: float = 0.9
    reach: int = 10
    established_by: int = 3
    stem_length: int = 3
    broader: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                "The threshold is a share of an entity's information, above 0"
            )

    def generalise(self, terms: pa.Array) -> pa.Array:
        """Map each term to ``<category>`` or ``stem*``, which cannot collide with a real term."""
        mapped_terms = pa.array(list(self.broader), pa.string())
        categories = pa.array(
            [f"<{name}>" for name in self.broader.values()], pa.string()
        )
        stems = pc.utf8_slice_codeunits(terms, 0, self.stem_length)
        wildcard_stems = pc.binary_join_element_wise(stems, "*", "")
        return pc.coalesce(
            categories.take(pc.index_in(terms, mapped_terms)), wildcard_stems
        )


@tidy
def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact identifiers and risky terms from ``text`` and add their ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points of the input text.
    Spans are ordered by start, then by kind: ``email``, ``ip``, ``card``, ``phone``, and for terms
    ``generalised`` or ``removed``. Except for generalised terms, each span is replaced with its
    kind in square brackets. Overlapping identifiers use the first identifier's kind.

    A null text stays null and has no spans, and text length is unlimited. The risk threshold is
    inclusive. Every row is returned once and counts as a document, including duplicates and rows
    with a null ``doc_id``. Other columns pass through, except that an existing ``spans`` is
    overwritten. Empty input produces empty output.
    """
    texts = _select_keyed_texts(docs)
    contexts = _extract_entity_contexts(texts, policy)
    disclosures = _compute_disclosure_risk(texts, contexts, policy)
    risky_pairs = materialise(
        disclosures.filter(F.col("disclosure") >= policy.threshold)
    )
    replacements, n_established = materialise_with_count(
        _choose_replacements(risky_pairs, policy), "is_established"
    )

    candidates = contexts.filter("broader IS NOT NULL").selectExpr(
        "row_key", "term", "true is_beside"
    )
    if n_established:
        all_terms = flat_map(
            texts, _extract_distinct_terms, "row_key LONG, term STRING"
        )
        bloom_matches, _ = split_by_filter(
            all_terms, replacements.filter("is_established"), "term"
        )
        candidates = candidates.union(
            materialise(bloom_matches).selectExpr("*", "false")
        )
    key_col = get_unique_column_name(docs, "row_key")
    replacements_col = get_unique_column_name(docs, "rulings")
    doc_replacements = (
        salted_lookup_join(candidates, replacements, "term", spread_by=["row_key"])
        .filter("is_beside OR is_established")
        .groupBy(F.col("row_key").alias(key_col))
        .agg(F.collect_set(F.struct("term", "stand_in")).alias(replacements_col))
    )
    keyed_docs = docs.withColumn(key_col, F.expr(_ROW_KEY))
    joined = bloom_join(keyed_docs, materialise(doc_replacements), [key_col], "left")
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
    return with_batch_columns(
        joined, [F.expr(_TEXT), replacements_col], _redact_texts, schema
    ).drop(key_col, replacements_col)


@tidy
def term_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Compute the disclosure risk of each ``term`` or generalisation per co-occurring ``entity``.

    ``together`` counts the distinct trigrams around the pair's first co-occurrence in each document,
    so duplicate pages add no evidence. ``apart`` counts the documents where the term appears but
    does not co-occur with the entity. ``p(e | t)`` is ``together / (together + apart)``, and
    ``p(e)`` is the fraction of documents containing the entity. ``information`` and ``revealed``
    are in bits. ``disclosure`` is ``revealed / information`` rounded to nine decimals, or 0 if the
    entity appears in every document. Nulls and duplicates are counted as in :func:`sanitise`.
    """
    texts = _select_keyed_texts(docs)
    return _compute_disclosure_risk(
        texts, _extract_entity_contexts(texts, policy), policy
    ).drop("broader")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{_TEXT} AS text", f"{_ROW_KEY} AS row_key")


def _extract_entity_contexts(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return a row per document, entity and context term. Generalisations have a null ``broader``."""
    schema = "row_key LONG, entity STRING, term STRING, broader STRING, phrase LONG"
    return materialise(flat_map(texts, partial(_extract_context_terms, policy), schema))


def _compute_disclosure_risk(
    texts: DataFrame, contexts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    doc_freqs = materialise(
        count_keys(
            texts.select("text"),
            partial(_count_document_frequencies, policy),
            "item STRING",
        )
    )
    n_documents = (
        doc_freqs.filter(F.col("item") == _ANY_DOCUMENT).agg(F.sum("count")).first()[0]
    )
    pairs = materialise(
        contexts.groupBy("entity", "term", "broader").agg(
            F.expr("count(*) AS with_both"),
            F.expr("count(DISTINCT phrase) AS together"),
        )
    )
    term_counts = doc_freqs.toDF("term", "with_term")
    entity_counts = doc_freqs.toDF("entity", "with_entity")
    pairs = materialise(
        salted_lookup_join(pairs, term_counts, "term", spread_by=["entity"])
    )
    return (
        salted_lookup_join(
            pairs,
            entity_counts.filter("entity LIKE '%:%'"),
            "entity",
            spread_by=["term"],
        )
        .selectExpr(
            "entity",
            "term",
            "broader",
            "together",
            "with_term - with_both AS apart",
            f"log2({n_documents or 0} / with_entity) AS information",
            "information + log2(together / (together + apart)) AS revealed",
        )
        .withColumn(
            "disclosure", F.expr("nvl(round(try_divide(revealed, information), 9), 0)")
        )
    )


def _choose_replacements(
    risky_pairs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each risky term's replacement (null if also risky) and its ``is_established`` flag."""
    terms = risky_pairs.groupBy("term", "broader").agg(
        F.max("together").alias("together")
    )
    risky_generalisations = terms.filter("broader IS NULL").selectExpr(
        "term AS broader", "true AS is_unsafe"
    )
    flagged = salted_lookup_join(
        terms.filter("broader IS NOT NULL"),
        risky_generalisations,
        "broader",
        "left",
        ["term"],
    )
    return flagged.selectExpr(
        "term",
        "if(is_unsafe, NULL, broader) AS stand_in",
        f"together >= {policy.established_by} AS is_established",
    )


def _scan_identifiers(texts: pa.Array) -> tuple[list[str], list[list[Span]]]:
    strings = texts.fill_null("").to_pylist()
    return strings, list(map(find_identifiers, strings))


def _deduplicate_per_text(
    terms: Terms, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs, given one code per term."""
    pairs = np.sort(terms.owners << 32 | codes)
    pairs = pairs[arrays.run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(policy: SanitisationPolicy, texts: pa.Array) -> tuple:
    """Return the terms, generalisations and entities in a batch with their document counts."""
    strings, identifiers = _scan_identifiers(texts)
    terms = Terms(strings, identifiers)
    generalisations = policy.generalise(terms.vocabulary).dictionary_encode()
    entities = [
        entity
        for text, spans in zip(strings, identifiers)
        for entity in {normalise_identifier(text, span) for span in spans}
    ]
    non_term_items = pa.array([*entities, _ANY_DOCUMENT], pa.string())
    counts = [
        np.bincount(_deduplicate_per_text(terms, codes)[1])
        for codes in (terms.codes, generalisations.indices.to_numpy()[terms.codes])
    ]
    items = pa.concat_arrays(
        [terms.vocabulary, generalisations.dictionary, non_term_items]
    )
    return items, np.concatenate([*counts, np.ones(len(entities), int), [len(strings)]])


def _extract_context_terms(
    policy: SanitisationPolicy, texts: pa.Array, row_keys: pa.Array
) -> tuple:
    strings, identifiers = _scan_identifiers(texts)
    terms = Terms(
        [text if spans else "" for text, spans in zip(strings, identifiers)],
        identifiers,
    )
    mentions = [(i, span) for i, spans in enumerate(identifiers) for span in spans]
    text_idx = np.array([i for i, _ in mentions], np.int64)
    entities = pa.array(
        [normalise_identifier(strings[i], span) for i, span in mentions], pa.string()
    )
    next_term_idx = terms.first_from(
        text_idx, np.array([span.start for _, span in mentions], np.int64)
    )
    boundaries = np.concatenate([[0], next_term_idx, [len(terms.codes)]])
    starts = np.maximum.reduce(
        [next_term_idx - policy.reach, terms.offsets[text_idx], boundaries[:-2]]
    )
    stops = np.minimum.reduce(
        [next_term_idx + policy.reach, terms.offsets[text_idx + 1], boundaries[2:]]
    )
    mention_idx = arrays.owners(stops - starts)
    term_idx = arrays.concat_ranges(starts, stops - starts)

    def get_terms_at(offset: int) -> pa.Array:
        shifted_idx = np.clip(term_idx + offset, 0, len(terms.codes) - 1)
        out_of_bounds = (shifted_idx != term_idx + offset) | (
            terms.owners[shifted_idx] != terms.owners[term_idx]
        )
        return terms.vocabulary.take(
            pa.array(terms.codes[shifted_idx], mask=out_of_bounds)
        ).fill_null("")

    context_terms = get_terms_at(0)
    phrases = pc.binary_join_element_wise(
        get_terms_at(-1), context_terms, get_terms_at(1), "/"
    )
    generalisations = policy.generalise(context_terms)
    mention_arrays = [text_idx[mention_idx], entities.take(mention_idx)]
    hashes = Words(phrases).hashes.view(np.int64)
    group_cols = ["text", "entity", "term", "broader"]
    contexts = pa.concat_tables(
        pa.table([*mention_arrays, *term_arrays, hashes], [*group_cols, "phrase"])
        for term_arrays in (
            [context_terms, generalisations],
            [generalisations, pa.nulls(len(term_idx), pa.string())],
        )
    )
    deduplicated = contexts.group_by(group_cols, use_threads=False).aggregate(
        [("phrase", "first")]
    )
    row_idx, *rest = (
        deduplicated[name].combine_chunks() for name in (*group_cols, "phrase_first")
    )
    return row_keys.take(row_idx), *rest


def _extract_distinct_terms(texts: pa.Array, row_keys: pa.Array) -> tuple:
    terms = Terms(*_scan_identifiers(texts))
    text_idx, codes = _deduplicate_per_text(terms, terms.codes)
    return row_keys.take(text_idx), terms.vocabulary.take(codes)


def _redact_texts(texts: pa.Array, rulings: pa.Array) -> tuple:
    strings, identifiers = _scan_identifiers(texts)
    replacements = [
        dict(map(dict.values, entries or ())) for entries in rulings.to_pylist()
    ]
    flagged_idx = [i for i, mapping in enumerate(replacements) if mapping]
    terms = Terms(
        [strings[i] for i in flagged_idx], [identifiers[i] for i in flagged_idx]
    )
    edits = [{span: f"[{span.kind}]" for span in spans} for spans in identifiers]
    is_risky = pc.is_in(terms.vocabulary, rulings.flatten().field("term"))
    for term_idx in np.flatnonzero(
        is_risky.to_numpy(zero_copy_only=False)[terms.codes]
    ):
        text_idx = flagged_idx[terms.owners[term_idx]]
        term = terms.vocabulary[terms.codes[term_idx]].as_py()
        if term in replacements[text_idx]:
            replacement = replacements[text_idx][term]
            bounds = (terms.starts[term_idx], terms.ends[term_idx])
            span = Span(GENERALISED if replacement else REMOVED, *map(int, bounds))
            edits[text_idx][span] = replacement or f"[{REMOVED}]"

    spans = [sorted(text_edits, key=lambda span: span.start) for text_edits in edits]
    redacted = pa.array(map(_replace_spans, strings, spans, edits), pa.string())
    return pc.if_else(texts.is_valid(), redacted, None), spans


def _replace_spans(text: str, spans: list[Span], replacements: dict[Span, str]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
