"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.bloom import bloom_join
from hearthbook.session import prepare_session, repartition_small_scan

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Composite key of id and text hash, which distinguishes rows with the same id but different text.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Prepare the session and read the Parquet table ``name``, partitioned to use all cores."""
    prepare_session(spark)
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), body)[0]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` (a hash of the text) and ``text``."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`{}`".format(name.replace("`", "``"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing any columns with the same names."""
    name = get_unique_column_name(df, "fields")
    struct_df = df.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join ``column`` from materialized per-document ``results``.

    Returns the DataFrame and the joined column's name. Documents without a result are not shuffled.
    """
    text_key = get_unique_column_name(docs, "text_key")
    name = get_unique_column_name(docs, column)
    renamed = results.select(*DOCUMENT_KEY_COLUMNS, column).toDF(
        "doc_id", text_key, name
    )
    keyed_docs = docs.withColumn(text_key, F.xxhash64("text"))
    joined = bloom_join(keyed_docs, renamed, ["doc_id", text_key], "left")
    return joined.select(*map(quoted, docs.columns), name), name


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by the hash of ``key``."""
    key_hash = F.xxhash64(key)
    candidates = df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(key_hash).limit(max_rows)


def select_most_frequent(df: DataFrame, count_column: str, max_rows: int) -> DataFrame:
    """Filter ``count_column`` by the lowest power-of-two threshold leaving at most ``max_rows``.

    Only a histogram of up to 64 log2 buckets is collected, so this scales to any table size.
    """
    log2_bucket = F.floor(F.log2(count_column))
    remaining = max_rows
    for bucket, num_rows in sorted(
        df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        remaining -= num_rows
        if remaining < 0:
            return df.filter(log2_bucket > bucket)
    return df
