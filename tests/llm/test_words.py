import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hearthbook.llm.batches import CHUNK_BYTES, count_keys, with_batch_columns
from hearthbook.llm.frames import bounded_sample, select_most_frequent
from hearthbook.llm.words import Words
from tests.llm.corpus import create_documents_df, rows_of, words_of

TEXTS = st.lists(
    st.none() | st.text("aaaabé\x00 \n\x0b\u00a0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    token_lists = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, token_lists))
    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in token_lists
        for i in range(len(tokens) - size + 1)
    ]
    hashes = words.run_hashes(words.windows(size)[1], size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_with_batch_columns_bounds_chunk_size_and_aligns_results_with_rows(spark):
    sizes = [CHUNK_BYTES + 5, 0, 7, CHUNK_BYTES // 2, CHUNK_BYTES // 2, 9, 3]
    docs_df = create_documents_df(
        spark, [(n, "x" * size) for n, size in enumerate(sizes)]
    ).coalesce(1)

    def measure_chunk(texts):
        lengths = np.array([len(text) for text in texts.to_pylist()])
        return lengths, np.full(len(texts), lengths[:-1].sum())

    result_df = with_batch_columns(
        docs_df, ["text"], measure_chunk, "size LONG, before_last LONG"
    )
    assert sorted(rows_of(result_df, "doc_id", "size")) == list(enumerate(sizes))
    assert max(rows_of(result_df, "before_last")) < (CHUNK_BYTES,)


def test_count_keys_is_exact_when_keys_exceed_task_buffer(spark):
    docs_df = create_documents_df(
        spark, [(n, "x" * CHUNK_BYTES) for n in range(3)]
    ).coalesce(1)
    num_keys = 600_000
    counts_df = count_keys(
        docs_df.select("text"),
        lambda _: (np.arange(num_keys), [1] * num_keys),
        "key LONG",
    )
    assert rows_of(counts_df, "count") == {(3,): num_keys}


def test_select_most_frequent_and_bounded_sample_respect_row_limits(spark):
    counts_df = spark.range(1, 101).toDF("n")
    sizes = [
        select_most_frequent(counts_df, "n", limit).count()
        for limit in (0, 37, 68, 100)
    ]
    assert sizes == [0, 37, 37, 100]
    sample = rows_of(bounded_sample(counts_df, "n", 10), "n")
    assert len(sample) == 10
    assert sample == rows_of(bounded_sample(counts_df.repartition(3), "n", 10), "n")
