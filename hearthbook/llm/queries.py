"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.boosting import Forest
from hearthbook.llm.byte_bpe import round_trip
from hearthbook.llm.classifier import score_quality, train_classifier
from hearthbook.llm.fill_in_middle import fill_in_middle, restore
from hearthbook.llm.frames import WHITESPACE_CHARS, read_table
from hearthbook.llm.identifiers import IDENTIFIER_TYPES
from hearthbook.llm.jaccard import jaccard_components
from hearthbook.llm.lines import remove_repeated_lines
from hearthbook.llm.packing import cut_into_pieces, pack_pieces
from hearthbook.llm.pretokens import get_tokenizer_path
from hearthbook.llm.quality_rules import apply_quality_rules
from hearthbook.llm.sanitising import sanitise
from hearthbook.llm.search import quantise, top_k
from hearthbook.llm.substrings import remove_repeated_spans
from hearthbook.llm.token_counts import count_tokens
from hearthbook.llm.urls import ALLOW, BLOCK, filter_urls

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_LENGTH = 1024

# Hold out a quarter of the documents from training to evaluate the model.
HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 4 = 2"

# Host and path-prefix rules that apply regardless of the blocklist.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word spans and return word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_spans(_texts(spark, data_dir), window=50)
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITESPACE_CHARS}]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    docs = _texts(spark, data_dir)
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "score", "predicted"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on the ``labels`` table, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_classifier(docs, labels.filter(f"NOT ({HOLDOUT_FILTER})"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return their positions and checksums."""
    tokenizer_path = get_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks = cut_into_pieces(_texts(spark, data_dir), tokenizer_path, SEQUENCE_LENGTH)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SEQUENCE_LENGTH)


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across documents, keeping the first occurrence."""
    return remove_repeated_lines(_texts(spark, data_dir), window=3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_components(_texts(spark, data_dir), shingle=4, similarity=0.85).drop(
        "text_key"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top five inner-product neighbours of every 50th embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    counts = count_tokens(
        _texts(spark, data_dir), get_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def url_verdicts(spark: SparkSession, data_dir: str, blocklist: DataFrame) -> DataFrame:
    """Return each page's host, path, matching rule, verdict and ``blocklist`` membership."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    verdicts = filter_urls(pages, blocklist, URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    ranks_path = get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    return round_trip(_texts(spark, data_dir), ranks_path).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def infill_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and hashes of its example and restored text."""
    return restore(fill_in_middle(_texts(spark, data_dir))).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a hash of its PII spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialise_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return sanitise(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        F.sha2(serialise_spans(filter_spans(*IDENTIFIER_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialise_spans("spans").alias("spans"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
