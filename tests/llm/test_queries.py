"""Test the queries and the corpus pipeline against the sample tables."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from hearthbook.llm import queries, sql
from hearthbook.session import materialise
from tests.llm.corpus import (
    create_documents_df,
    apply_word_edits,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
)
from tests.llm.test_tokens import codecs, pack_token_ids, tokenizers
from tests.support import get_sample_dir


def run_sql(query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_sample_dir('sf0.01')}/{table}.parquet'"
        )
    result = connection.sql(query)
    return result.columns, result.fetchall()


@pytest.fixture(scope="module")
def texts():
    return dict(run_sql("SELECT doc_id, text FROM documents")[1])


@pytest.fixture(scope="module")
def labels():
    return dict(run_sql("SELECT doc_id, quality FROM labels")[1])


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.KEPT_WORDS),
        (queries.line_dedup, sql.KEPT_LINES),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.infill_round_trip, sql.INFILL_EXAMPLES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exact_queries_match_reference_sql(spark, query, statement):
    result_df = query(spark, get_sample_dir("sf0.01"))
    columns, rows = run_sql(statement)
    assert result_df.columns == columns
    assert rows_of(result_df, *columns) == Counter(rows)


def test_quality_scores_match_held_out_labels(spark, labels):
    scored_rows = queries.quality_scores(spark, get_sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in held_out_rows)
        >= 0.93 * len(held_out_rows)
        > 50
    )


def test_perplexity_bounds_separate_high_and_low_quality_documents(spark, labels):
    result_df = queries.perplexity_rules(spark, get_sample_dir("sf0.01")).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in result_df.collect()
    )
    assert confusion_matrix[1, True] > max(200, 19 * confusion_matrix[1, False])
    assert confusion_matrix[0, False] > 3 * max(
        confusion_matrix[0, True], confusion_matrix[1, False]
    )


def test_url_verdicts_match_reference_sql(spark):
    urls = [url for (url,) in run_sql("SELECT url FROM pages WHERE page_id % 3 = 0")[1]]
    blocked_urls = [url.replace("://", "://me@").split("#")[0] + "#x" for url in urls]
    blocked_urls += [url.replace(".example.", ".absent.") for url in urls]
    blocklist_df = spark.createDataFrame([(url,) for url in blocked_urls], "url STRING")
    result_df = queries.url_verdicts(spark, get_sample_dir("sf0.01"), blocklist_df)
    columns, rows = run_sql(
        f"WITH url_blocklist AS (SELECT unnest({blocked_urls}) AS url) FROM ({sql.URL_VERDICTS})"
    )
    assert rows_of(result_df, *columns) == Counter(rows)
    assert all(row[-1] for row in rows if row[0] % 3 == 0) and not all(
        row[-1] for row in rows
    )


def test_token_queries_match_reference_tokenizers(spark, texts):
    counts_df = queries.token_counts(spark, get_sample_dir("sf0.01"))
    expected_counts = {
        doc_id: len(tokenizers()[1].encode(text)) for doc_id, text in texts.items()
    }
    assert rows_of(counts_df, "doc_id", "n_tokens", "over_limit") == Counter(
        (doc_id, n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in expected_counts.items()
    )
    for row in queries.bpe_round_trip(spark, get_sample_dir("sf0.01")).collect():
        token_ids = codecs()[1].encode_ordinary(texts[row.doc_id])
        hash_inputs = (pack_token_ids(token_ids), texts[row.doc_id].encode())
        assert row[1:] == (
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )


def test_packed_sequences_preserve_all_tokens_with_little_padding(spark, texts):
    token_ids = {
        doc_id: [*tokenizers()[1].encode(text).ids, 2] for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for row in (
        queries.packed_sequences(spark, get_sample_dir("sf0.01"))
        .orderBy("offset")
        .collect()
    ):
        assert row.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[row.doc_id][row.start :][: row.length])
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert (
        0.995 * 1024 * len(sequence_lengths)
        <= sequence_lengths.total()
        == sum(map(len, token_ids.values()))
    )


def test_each_stage_produces_expected_output_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(8)
    clean_words = [generate_words(rng, 150) for _ in range(40)]
    footer = "\nhome\nabout\ncontact"
    texts = [" ".join(words) for words in clean_words]
    # Add synthetic low-quality documents.
    texts += [
        " ".join(f"{word}###" for word in generate_words(rng, 100)) for _ in range(20)
    ]
    texts[10:12] = texts[10] + footer, texts[11] + footer
    texts[13] = " ".join(apply_word_edits(rng, clean_words[12], 1))
    texts[15] = " ".join(clean_words[15] + ["then", *clean_words[14][:60]])
    texts[17] = " ".join(clean_words[16][:70])
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(60)]
    labels = spark.createDataFrame(labels, "doc_id LONG, quality INT")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = create_documents_df(
        spark, build_rows_with_edge_cases(texts), "source", "score", "n_removed"
    )
    docs_df = docs_df.selectExpr("*", "string(NULL) AS lang", "bigint(NULL) AS n_chars")

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs_df.collect()
                if row.doc_id in range(10, 60)
            }
        )
    expected = [dict(enumerate(texts[10:40], start=10))]
    expected.append(expected[-1] | {11: " ".join(clean_words[11])})
    expected.append(
        {doc_id: text for doc_id, text in expected[-1].items() if doc_id != 13}
    )
    expected.append(
        {doc_id: text for doc_id, text in expected[-1].items() if doc_id != 17}
    )
    expected[-1][15] = " ".join(clean_words[15]) + " then "
    assert stage_outputs == expected
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_documents(spark, docs_df, str(tmp_path))
    assert rows_of(packed_df.filter("piece = 0"), "doc_id") == rows_of(
        docs_df, "doc_id"
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        empty_df = spark.read.parquet(f"{get_sample_dir('sf0.001')}/{table}").limit(0)
        empty_df.write.parquet(str(tmp_path / table))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
