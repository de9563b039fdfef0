import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthbook.llm.boosting import Booster
from hearthbook.llm.classifier import score_quality, train_classifier
from hearthbook.llm.kneser_ney import count_model
from hearthbook.llm.quality_rules import apply_quality_rules
from hearthbook.llm.statistics import compute_base_counts, features
from hearthbook.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
    words_of,
)


class ReferenceKneserNey:
    """Reference implementation of byte-level interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, counts=None):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = counts or Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
            t = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(t[k] for k in (1, 2, 3, 4)):
                discounts = [
                    k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *discounts] if min(discounts) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        successor_counts = self.followers.get(ngram[:-1])
        if not successor_counts:
            return self.probability(ngram[1:])
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in successor_counts.values())
        discounted_count = count - discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            successor_counts.values()
        )

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_likelihood = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_likelihood / ngram_counts.total())


def generate_low_quality_text(rng, kind):
    # These texts are deliberately corrupted for testing.
    words = generate_words(rng, 120)
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 30)][
        kind % 3
    ]


@given(st.lists(st.none() | st.text("ab#é \n\r", max_size=60), min_size=1, max_size=5))
def test_base_counts_match_reference(texts):
    def compute_expected_counts(text):
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
        ]
        n_repeated_words = len({i + n for i in repeat_starts for n in range(3)})
        chars = "".join(words)
        return (
            len(words),
            len(chars),
            chars.count("#"),
            len(lines) - len(set(lines)),
            n_repeated_words,
        )

    actual = compute_base_counts(Words(pa.array(texts, pa.string())))
    assert list(zip(*actual)) == list(map(compute_expected_counts, texts))


@pytest.mark.parametrize(("order", "max_broadcast_rows"), [(1, 0), (3, 40), (5, 10**6)])
def test_perplexity_matches_reference_for_seen_and_unseen_texts(
    spark, order, max_broadcast_rows
):
    rng = random.Random(order)
    noise = ["".join(rng.choices("abcdefghijklmnoé ", k=900)) for _ in range(4)]
    texts = [
        *noise,
        *(" ".join(generate_words(rng, 80)) for _ in range(12)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, [None, "en", "en", "new"][n % 4]) for n, text in enumerate(texts)]
    docs_df = spark.createDataFrame(
        rows, "doc_id LONG, text STRING, lang STRING"
    ).coalesce(2)
    model = count_model(docs_df.filter("doc_id % 4 < 2"), order)
    result_df = apply_quality_rules(
        docs_df, model, max_broadcast_rows=max_broadcast_rows
    )
    training_texts = {None: texts[0::4], "en": texts[1::4], "new": []}
    reference_models = {
        lang: ReferenceKneserNey(lang_texts, order)
        for lang, lang_texts in training_texts.items()
    }
    expected = {
        doc_id: reference_models[lang].perplexity(text) for doc_id, text, lang in rows
    }
    assert dict(result_df.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected
    )


def test_default_model_uses_leave_one_out_perplexity(spark):
    texts = ["abracadabra abra", "cadabra zzzzzzz", "abracadabra", ""]
    ngram_counts = Counter(
        ngram for text in texts for ngram in ReferenceKneserNey([], 5).grams(text)
    )
    full_model = ReferenceKneserNey(texts, 5)

    def leave_one_out_log_prob(ngram):
        model = ReferenceKneserNey([], 5, ngram_counts - Counter([ngram]))
        model.discounts = full_model.discounts
        return math.log(model.probability(ngram))

    expected = [
        math.exp(-np.mean(list(map(leave_one_out_log_prob, full_model.grams(text)))))
        for text in texts
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, enumerate(texts), "lang"), max_broadcast_rows=15
    )
    assert [row.perplexity for row in sorted(result_df.collect())] == pytest.approx(
        expected
    )


def test_perplexity_bounds_and_base_rules_keep_only_clean_texts(spark):
    rng = random.Random(5)
    clean_texts = [
        " ".join(generate_words(rng, size)) for size in (50, 20_000, *[200] * 60)
    ]
    gibberish = " ".join("".join(rng.choices("qwxzjkv", k=6)) for _ in range(80))
    low_entropy_text = " ".join("z" * size for size in range(40, 100))
    rows = build_rows_with_edge_cases(
        [
            *clean_texts,
            gibberish,
            low_entropy_text,
            " ".join(generate_words(rng, 49)),
            generate_low_quality_text(rng, 2),
        ]
    )
    docs_df = create_documents_df(spark, rows, "lang", "kept", "row", "missing")
    result_rows = apply_quality_rules(docs_df).collect()
    expected = Counter((doc_id, text in clean_texts) for doc_id, text in rows)
    assert Counter((row.doc_id, row.kept) for row in result_rows) == expected
    high, low, short, repetitive = sorted(
        row for row in result_rows if row.doc_id in range(62, 66)
    )
    assert high.perplexity > high.upper_band and low.perplexity < low.lower_band
    assert [row.base_failed for row in (high, low, short, repetitive)] == [
        False,
        False,
        True,
        True,
    ]

    log_perplexities = [
        round(math.log(row.perplexity), 3) for row in result_rows if not row.base_failed
    ]
    q1, q3 = np.percentile(log_perplexities, [25, 75])
    margin = 3 * max(q3 - q1, 0.05)
    assert (low.lower_band, low.upper_band) == pytest.approx(
        np.exp([q1 - margin, q3 + margin])
    )


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).random((3000, 4), np.float32)
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(int)
    model = Booster().fit(samples[:2000], labels[:2000])
    assert np.mean((model.predict(samples[2000:]) > 0.5) == labels[2000:]) > 0.97
    margin = model.prior
    for split_features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(split_features):
            node = 2 * node + (
                2 if samples[-1, split_features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(split_features)]
    assert model.predict(samples[-1:]) == pytest.approx([1 / (1 + math.exp(-margin))])


def test_histogram_splits_match_exhaustive_threshold_search():
    rng = np.random.default_rng(1)
    samples = rng.integers(0, 6, (400, 3)).astype(float)
    labels = (samples[:, 0] * samples[:, 1] + 8 * rng.random(400) > 11).astype(int)
    booster = Booster(trees=4, depth=2)
    model = booster.fit(samples, labels)

    def build_leaf_masks(node_mask, gradients, hessians, depth):
        def score_split(split):
            return sum(
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
                for mask in split
            )

        left_masks = [
            column <= threshold for column in samples.T for threshold in range(6)
        ]
        splits = [(node_mask & mask, node_mask & ~mask) for mask in left_masks if depth]
        valid_splits = [
            split for split in splits if min(map(sum, split)) >= booster.least_leaf_rows
        ]
        best_split = max([(node_mask,), *valid_splits], key=score_split)
        child_leaves = (
            build_leaf_masks(mask, gradients, hessians, depth - 1)
            for mask in best_split
        )
        return sum(child_leaves, ()) if len(best_split) > 1 else best_split

    margins = np.full(400, model.prior)
    for _ in range(booster.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        for leaf_mask in build_leaf_masks(
            np.ones(400, bool), gradients, hessians, booster.depth
        ):
            leaf_weight = gradients[leaf_mask].sum() / (hessians[leaf_mask].sum() + 1)
            margins[leaf_mask] += booster.learning_rate * leaf_weight
    assert model.predict(samples) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_features_are_independent_of_batching():
    batched = features(pa.array(EDGE_CASE_TEXTS))
    unbatched = [features(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS]
    assert np.isfinite(batched).all() and np.array_equal(batched, unbatched)


def test_classifier_predicts_held_out_labels_and_scores_edge_cases(spark):
    rng = random.Random(6)
    texts = [
        (
            generate_low_quality_text(rng, n)
            if n % 4 == 0
            else " ".join(generate_words(rng, 120))
        )
        for n in range(400)
    ]
    rows = build_rows_with_edge_cases(texts)
    docs_df = create_documents_df(spark, rows, "quality", "features", "score")
    labels = [
        *((n, int(n % 4 > 0)) for n in range(300)),
        (4, 1),
        (5, None),
        (None, 0),
        (9999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id LONG, quality INT")
    scored_rows = score_quality(
        docs_df, train_classifier(docs_df, labels, max_rows=200)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    assert all(0 <= row.score <= 1 and row.quality == "mine" for row in scored_rows)
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.doc_id in range(300, 400)
    }
    assert held_out_predictions == {n: int(n % 4 > 0) for n in range(300, 400)}
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_handles_empty_labels_and_documents(spark):
    docs_df = create_documents_df(spark, [(1, "text")])
    empty_df = create_documents_df(spark, [], "lang")
    model = train_classifier(
        docs_df, spark.createDataFrame([], "doc_id LONG, quality INT")
    )
    [(score, predicted)] = rows_of(score_quality(docs_df, model), "score", "predicted")
    assert (score, predicted) == (pytest.approx(0.75), 1)
    thresholds = (score, math.nextafter(score, 1))
    assert [
        score_quality(docs_df, model, threshold).first().predicted
        for threshold in thresholds
    ] == [1, 0]
    assert score_quality(empty_df, model).collect() == []
    assert apply_quality_rules(empty_df).collect() == []
