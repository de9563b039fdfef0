"""Test spelling normalisation. All texts and typos are synthetic."""

import random
import re
from collections import Counter

import pytest

from hearthbook.llm.respelling import respell
from hearthbook.llm.spelling_variants import group_variants, extract_words
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
)


def create_variants_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "word STRING, root STRING")


def test_replaces_whole_words_and_preserves_case(spark):
    variant_pairs = [
        ("ledgr", "ledgers"),
        ("ledgr", "ledger"),
        ("cafée", "café"),
        ("the", None),
    ]
    expected_by_text = {
        "Ledgr, LEDGR;\nledgr2 ledgrs": ("Ledger, LEDGER;\nledger2 ledgrs", 3),
        "the 🍜Cafée": ("the 🍜Café", 1),
        "the ledger": ("the ledger", 0),
    }
    result_df = respell(
        create_documents_df(spark, enumerate(expected_by_text)),
        create_variants_df(spark, *variant_pairs, (None, "x")),
    )
    assert rows_of(result_df, "text", "n_respelt") == Counter(expected_by_text.values())


def test_respelling_grouped_variants_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(2)
    texts = [
        " ".join([*generate_words(rng, 60), "statement " * 3, "statment"])
        for _ in range(150)
    ]
    rows = build_rows_with_edge_cases(
        [*texts, "statment statement statement " * 20_000]
    )
    docs_df = create_documents_df(spark, rows, "row_key", "roots", "word", "n_respelt")
    variants_df = group_variants(extract_words(docs_df))
    root_by_word = {
        row.word: row.root for row in variants_df.filter("root != word").collect()
    }
    assert root_by_word["statment"] == "statement" and len(root_by_word) > 10

    def respell_brute_force(text):
        tokens = re.split("([A-Za-zÀ-ÿ]+)", text or "")
        rewritten = "".join(root_by_word.get(token, token) for token in tokens)
        return text and rewritten, sum(token in root_by_word for token in tokens)

    result_df = respell(docs_df, variants_df)
    assert rows_of(
        result_df, "doc_id", "text", "n_respelt", "row_key", "roots", "word"
    ) == Counter(
        (doc_id, *respell_brute_force(text), "mine", "mine", "mine")
        for doc_id, text in rows
    )


@pytest.mark.parametrize("texts", [[], [None, "", "ledgr"]])
def test_handles_empty_documents_or_variants(spark, texts):
    result_df = respell(
        create_documents_df(spark, enumerate(texts)), create_variants_df(spark)
    )
    assert rows_of(result_df, "text", "n_respelt") == Counter(
        (text, 0) for text in texts
    )
