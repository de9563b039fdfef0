"""Pipeline that filters raw documents, deduplicates them and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns exactly the ``documents`` columns, with ``n_chars`` recomputed. See each
operator for how it handles nulls, empty or long texts and duplicate rows. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.classifier import score_quality
from hearthbook.llm.frames import WHITESPACE_CHARS
from hearthbook.llm.jaccard import drop_near_duplicates
from hearthbook.llm.lines import remove_repeated_lines
from hearthbook.llm.packing import cut_into_pieces, pack_pieces
from hearthbook.llm.pretokens import get_tokenizer_path
from hearthbook.llm.queries import SEQUENCE_LENGTH, TOKENIZER, train_quality_model
from hearthbook.llm.substrings import remove_repeated_spans
from hearthbook.session import (
    materialise,
    prepare_session,
    repartition_small_scan,
    tidy,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    docs = _select_documents(docs)
    scored_df = score_quality(docs, train_quality_model(docs, sf_dir))
    return scored_df.filter("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, dropping documents that lose all their words."""
    return _to_cleaned_documents(
        remove_repeated_lines(_select_documents(docs), window=3)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(_select_documents(docs), shingle=5, similarity=0.8)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, dropping documents that lose all words."""
    return _to_cleaned_documents(
        remove_repeated_spans(_select_documents(docs), window=50)
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    pieces_df = cut_into_pieces(
        _select_documents(docs), get_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_documents),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    prepare_session(docs.sparkSession)
    return repartition_small_scan(docs.select(DOCUMENT_COLUMNS))


def _to_cleaned_documents(deduplicated_df: DataFrame) -> DataFrame:
    filtered_df = deduplicated_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
