"""Audit CSV drop files before they are imported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.csv_text import csv_fields, split_csv_records
from hearthbook.operators.joins import lookup_join
from hearthbook.session import materialise, repartition_small_scan
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import DROP_FILES


def drop_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each CSV file's column, record and ragged record counts and any file it duplicates."""
    return build_file_audit(
        repartition_small_scan(Warehouse(spark, data_dir, work_dir).read(DROP_FILES))
    )


def build_file_audit(files: DataFrame) -> DataFrame:
    """Profile CSV files and detect duplicates within each folder.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    field_counts = F.transform(
        split_csv_records("file_text"), lambda record: F.size(csv_fields(record))
    )
    file_stats = materialise(
        files.filter(F.col("file_path").endswith(".csv"))
        .withColumn("widths", field_counts)
        .selectExpr(
            "file_id",
            "file_path",
            "coalesce(get(widths, 0), 0) AS column_count",
            "greatest(size(widths) - 1L, 0L) AS record_count",
            "bigint(size(filter(widths, width -> width != widths[0]))) AS ragged_count",
            "regexp_extract(file_path, '(?s)^.*/', 0) AS folder",
            "sha2(file_text, 256) AS digest",
        )
    )
    originals = file_stats.groupBy("folder", "digest").agg(
        F.expr("min(file_id) AS original")
    )
    return lookup_join(file_stats, originals, ["folder", "digest"]).selectExpr(
        "* EXCEPT (folder, digest, original)", "nullif(original, file_id) AS copy_of"
    )
