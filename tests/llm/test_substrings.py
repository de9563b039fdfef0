import random
from collections import Counter

import pytest

from hearthbook.llm.substrings import remove_repeated_spans, repeated_spans
from tests.llm.corpus import (
    create_documents_df,
    apply_word_edits,
    generate_words,
    build_rows_with_edge_cases,
    words_of,
)


def brute_force(rows, window_size):
    def get_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(words_of(text)) if doc_id is not None else ():
            first_doc_ids[window] = min(first_doc_ids.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for start, window in enumerate(
            get_windows(words) if doc_id is not None else ()
        ):
            removed_positions.update(
                range(start, start + window_size)
                if first_doc_ids[window] < doc_id
                else ()
            )
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, remaining_words, len(words), len(removed_positions)] += 1
    return expected


def generate_overlapping_texts(rng, window_size):
    base_words = generate_words(rng, 6 * window_size)
    passage = generate_words(rng, window_size)
    long_doc = generate_words(rng, 20_000)
    texts = [apply_word_edits(rng, base_words, rng.randrange(5)) for _ in range(40)]
    texts += [
        generate_words(rng, 9) + passage[offset:] + generate_words(rng, 9)
        for offset in (0, 0, 1, 1)
    ]
    texts += [
        ["la"] * n
        for n in (window_size - 1, window_size + 3, window_size, 3 * window_size)
    ]
    texts += [["a", "b", "c"] * n for n in (window_size, 2 * window_size)]
    texts += [rng.choices("xy", k=4 * window_size) for _ in range(10)]
    texts += [
        generate_words(rng, 2 * window_size) * 2,
        long_doc,
        apply_word_edits(rng, long_doc, 100),
        *[base_words] * 30,
    ]
    rng.shuffle(texts)
    return [
        rng.choice([" ", "\n", " \t "]).join(words)
        for words in [base_words, passage, *texts]
    ]


@pytest.mark.parametrize("size", [1, 6, 50])
def test_dedup_matches_brute_force_on_overlaps_cycles_duplicates_and_edge_cases(
    spark, as_on_a_cluster, size
):
    rows = build_rows_with_edge_cases(
        generate_overlapping_texts(random.Random(size), size)
    )
    result_df = remove_repeated_spans(
        create_documents_df(spark, rows, "cuts", "text_key", "n_words"), size
    )
    result_rows = result_df.collect()
    assert {(row.cuts, row.text_key) for row in result_rows} == {("mine", "mine")}
    assert brute_force(rows, size) == Counter(
        (row.doc_id, tuple(words_of(row.text)), row.n_words, row.n_removed)
        for row in result_rows
    )


def test_preserves_remaining_whitespace_and_reports_span_sources(spark):
    rows = [
        (1, "so a b c d"),
        (2, " x\ty a\nb  c d z\n\nend "),
        (3, None),
        (4, "b c d"),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_texts = dict(
        remove_repeated_spans(docs_df, 3).select("doc_id", "text").collect()
    )
    assert deduplicated_texts == {1: "so a b c d", 2: " x\ty z\n\nend ", 3: None, 4: ""}
    spans_df = repeated_spans(docs_df, 3).drop("text_key")
    assert set(map(tuple, spans_df.collect())) == {(2, 2, 6, 1, 1), (4, 0, 3, 1, 2)}


@pytest.mark.parametrize("copies", [20, 2000])
def test_span_count_scales_linearly_with_near_duplicates(spark, copies):
    rng = random.Random(copies)
    base_words = generate_words(rng, 300)
    edit_positions = enumerate(rng.choices(range(300), k=copies))
    rows = [
        (n, " ".join([*base_words[:pos], f"w{n % 7}", *base_words[pos + 1 :]]))
        for n, pos in edit_positions
    ]
    spans = repeated_spans(create_documents_df(spark, rows)).collect()
    assert len(spans) <= 6 * copies
    covered_positions = {
        (span.doc_id, pos) for span in spans for pos in range(span.start, span.stop)
    }
    assert len(covered_positions) == sum(
        n_removed for *_, n_removed in brute_force(rows, 50)
    )


def test_span_count_is_bounded_for_periodic_text(spark):
    rng = random.Random(9)
    rows = [
        (n, " ".join(generate_words(rng, 30) + ["tick", "tock"] * (200 + n)))
        for n in range(40)
    ]
    assert repeated_spans(create_documents_df(spark, rows)).count() <= 3 * len(rows)


def test_handles_empty_input(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
