import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hearthbook.llm.fill_in_middle import FimConfig, fill_in_middle, restore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
)

RESULT_COLUMNS = (
    "doc_id",
    "n",
    "form",
    "prefix_chars",
    "middle_chars",
    "text",
    "output_sha256",
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(doc_id, text, config):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    hashes = [
        int(sha256(f"{config.seed}:{doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)
    ]
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if (
        doc_id is None
        or not text
        or has_sentinel
        or hashes[2] % 100 >= config.percent_rearranged
    ):
        return doc_id, len(units), "plain", None, None, text, sha256(text)
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, m, s = config.sentinels
    form = "spm" if hashes[3] % 100 < config.percent_suffix_first else "psm"
    output = (
        (s + suffix + p + prefix if form == "spm" else p + prefix + s + suffix)
        + m
        + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, sha256(output)


@pytest.mark.parametrize(
    "recipe",
    [FimConfig(), FimConfig(7, 100, 50, ("«pre»", "«mid»", "«suf»"), piece_units=3)],
    ids=["usual", "tiny pieces"],
)
def test_examples_match_brute_force_and_round_trip(spark, recipe):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, n)) for n in (40, 3, 20_000, *range(60))]
    texts += ["".join(rng.choices("<>PSM é", k=12)) for _ in range(300)]
    rows = build_rows_with_edge_cases(
        [*texts, "a <M> b", "«mid»", *EDGE_CASE_TEXTS * 3]
    )
    examples = fill_in_middle(create_documents_df(spark, rows, "form", "a.b"), recipe)
    assert rows_of(examples, *RESULT_COLUMNS) == Counter(
        brute_force(*row, recipe) for row in rows
    )
    restored = restore(examples, recipe)
    assert rows_of(restored, "doc_id", "text", "restored_sha256", "`a.b`") == Counter(
        (doc_id, text or "", sha256(text or ""), "mine") for doc_id, text in rows
    )


def test_restore_returns_null_when_text_does_not_match_form(spark):
    rows = [
        ("psm", "<P>a<S>c<M>b", "abc"),
        ("spm", "<S>c<P>a<M>b", "abc"),
        ("plain", None, ""),
        ("psm", "<S>c<P>a<M>b", None),
        ("psm", "x<P>a<S>c<M>b", None),
        ("psm", "<P>a<S>c", None),
        ("other", "abc", None),
        (None, "abc", None),
    ]
    restored = restore(
        spark.createDataFrame(rows, "form STRING, text STRING, wanted STRING")
    )
    assert rows_of(restored, "text", "wanted") == Counter(
        (row[2], row[2]) for row in rows
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    duplicates = spark.range(900, numPartitions=3).selectExpr(
        "5L AS doc_id", "'a b c' AS text"
    )
    partition_counts = (
        fill_in_middle(duplicates).groupBy(F.spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_counts.collect()] == [300] * 3


def test_empty_input(spark):
    assert (
        restore(fill_in_middle(create_documents_df(spark, []).limit(0))).collect() == []
    )


@pytest.mark.parametrize(
    "sentinels", [("P", "P", "S"), ("|p|", "|m|", "|s|"), ("", "M", "S")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        replace(FimConfig(), sentinels=sentinels)
