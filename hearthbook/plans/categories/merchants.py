"""Infer missing merchant names from the feed rows that have one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import safe_ratio
from hearthbook.functions.text import description_words
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.keyed import deduplicate_by_txn_id, first_per_key, union_all
from hearthbook.plans.statements.lines import read_statement_lines
from hearthbook.session import run_concurrently, materialise
from hearthbook.sources.accounts import MANUAL_ACCOUNT_MARKER
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import RAW_TXNS

# A phrase maps to a merchant only if at least this fraction of its rows have that merchant.
_MIN_AGREEMENT = 0.8

# Banks truncate descriptions. A merchant name still matches if this many characters remain.
_MIN_TRUNCATED_LENGTH = 14


def infer_merchants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer the merchant of each statement line and of each stored transaction that lacks one.

    ``origin`` is ``feed``, ``manual`` or ``statement``. ``merchant_name`` stays null when no phrase
    matches, e.g. for transfers and fees. The result is saved as ``inferred_merchants``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    txns_df = deduplicate_by_txn_id(warehouse.read(RAW_TXNS))
    origin = f"if(contains(account_id, '{MANUAL_ACCOUNT_MARKER}'), 'manual', 'feed') AS origin"
    no_merchant_df = txns_df.filter("merchant_name IS NULL").selectExpr(
        origin, "txn_id", "txn_name"
    )
    lines_df = read_statement_lines(warehouse).selectExpr(
        "'statement' AS origin", "txn_id", "txn_name"
    )
    targets_df, phrases_df = run_concurrently(
        spark,
        lambda: materialise(no_merchant_df.unionByName(lines_df)),
        lambda: warehouse.save("merchant_phrases", build_merchant_phrases(txns_df)),
    )
    return warehouse.save("inferred_merchants", with_merchants(targets_df, phrases_df))


def build_merchant_phrases(txns_df: DataFrame) -> DataFrame:
    """Build the phrase-to-merchant lookup table for each match ``method``.

    ``name`` matches the merchant name anywhere in a description. ``cut_name`` matches a truncated
    name at the end of a description. ``description`` matches a whole description previously seen
    with the merchant, which covers codes that do not resemble the name.
    """
    counts_df = materialise(
        txns_df.filter("merchant_name IS NOT NULL")
        .groupBy("merchant_name", "txn_name")
        .count()
    )
    descriptions_df = counts_df.select(
        "merchant_name", "count", _normalise_phrase("txn_name")
    )
    names_df = (
        counts_df.groupBy("merchant_name")
        .agg(F.expr("sum(count) AS count"))
        .select("*", _normalise_phrase("merchant_name"))
    )
    prefixes = f"transform(sequence({_MIN_TRUNCATED_LENGTH}, length(phrase)), n -> rtrim(left(phrase, n)))"
    truncated_df = names_df.filter(
        f"length(phrase) >= {_MIN_TRUNCATED_LENGTH}"
    ).withColumn("phrase", F.expr(f"explode(array_distinct({prefixes}))"))
    dfs_by_method = {
        "description": descriptions_df,
        "name": names_df,
        "cut_name": truncated_df,
    }
    return (
        union_all(
            df.withColumn("method", F.lit(method))
            for method, df in dfs_by_method.items()
        )
        .filter("phrase != ''")
        .groupBy("method", "phrase", "merchant_name")
        .agg(F.expr("sum(count) AS seen"))
        .groupBy("method", "phrase")
        .agg(
            F.expr("min_by(merchant_name, (-seen, merchant_name)) AS merchant_name"),
            safe_ratio("max(seen)", "sum(seen)").alias("agreement"),
            F.expr("max(seen) AS support"),
        )
        .filter(f"agreement >= {_MIN_AGREEMENT}")
    )


def with_merchants(df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Add the merchant and match details for the longest matching phrase in each ``txn_name``."""
    max_words_df = phrases_df.filter("method = 'name'").selectExpr(
        "max(size(split(phrase, ' ')))"
    )
    ngrams_df = (
        df.select("txn_name")
        .distinct()
        .withColumns(
            {"words": description_words("txn_name"), "longest": max_words_df.scalar()}
        )
        .selectExpr("*", "size(words) AS size", "posexplode(words) AS (skipped, word)")
        .selectExpr(
            "*", "explode(sequence(1, least(longest, size - skipped))) AS taken"
        )
        .withColumn("run", F.expr("array_join(slice(words, skipped + 1, taken), ' ')"))
        .selectExpr(
            "txn_name",
            "stack(3, 'name', run, 'cut_name', if(skipped + taken = size, run, NULL), "
            "'description', if(skipped = 0 AND taken = 1, array_join(words, ' '), NULL)) "
            "AS (method, phrase)",
        )
    )
    longest_first = [
        F.length("phrase").desc(),
        F.desc("support"),
        F.desc("method"),
        "phrase",
    ]
    best_matches_df = first_per_key(
        lookup_join(ngrams_df, phrases_df, ["method", "phrase"]),
        ["txn_name"],
        longest_first,
    )
    return lookup_join(df, best_matches_df, "txn_name", "left").select(
        *df.columns, "merchant_name", "method", "agreement", "support"
    )


def _normalise_phrase(col_name: str) -> Column:
    return F.array_join(description_words(col_name), " ").alias("phrase")
