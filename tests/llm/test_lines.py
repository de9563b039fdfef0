import random
from collections import Counter

from pyspark.sql import functions as F

from hearthbook.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    create_documents_df,
    rows_of,
    build_rows_with_edge_cases,
    words_of,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, key, text in sorted({row for row in rows if None not in row}):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and any(map(words_of, window)):
                removed |= {start, start + 1, start + 2}
            seen.add(window)
        results[doc_id, key] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    expected = Counter()
    for doc_id, key, text in rows:
        cleaned_text, n_removed = results.get((doc_id, key), (text, 0))
        expected[
            doc_id, cleaned_text, 0 if text is None else text.count("\n") + 1, n_removed
        ] += 1
    return expected


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "b\nc\nd"),
    ]
    assert sorted(
        rows_of(
            remove_repeated_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
        )
    ) == [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny", 6, 4),
        (3, "a\nb\nz\nc\nd", 5, 0),
        (4, "", 3, 3),
    ]


def test_matches_brute_force_on_edge_cases_and_preserves_other_columns(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    lines = ["", " ", "a", "b", "ab", "a\r", "é", "menu"]
    sizes = [9, 9, 40_000, *(rng.randrange(1, 12) for _ in range(80))]
    rows = build_rows_with_edge_cases(
        "\n".join(rng.choices(lines, k=size)) for size in reversed(sizes)
    )
    docs = create_documents_df(
        spark, rows, "starts", "Fields", "found_id", "text_key", "a.b", "n_lines"
    )
    result = remove_repeated_lines(docs)
    hashed_rows = docs.select("doc_id", F.xxhash64("text"), "text").collect()
    assert rows_of(result, *RESULT_COLUMNS) == brute_force(
        list(map(tuple, hashed_rows))
    )
    assert set(rows_of(result, "starts", "Fields", "found_id", "`a.b`")) == {
        ("mine",) * 4
    }
    assert result.columns == [*docs.columns, "n_removed"]


def test_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
