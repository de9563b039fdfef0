"""Extract additional transaction fields from the feed's raw JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.json_text import (
    document_field,
    is_json_object,
    with_json_document,
)
from hearthbook.functions.parsing import parse_iso_timestamp, utc_date
from hearthbook.session import repartition_small_scan
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import RAW_TXNS

# Maps each output column name to its JSON path and SQL type.
DEFAULT_FIELDS = {
    "payment_channel": ("$.payment_channel", "STRING"),
    "iso_currency_code": ("$.iso_currency_code", "STRING"),
    "city": ("$.location.city", "STRING"),
    "store_number": ("$.location.store_number", "STRING"),
    "first_category": ("$.category[0]", "STRING"),
    "check_number": ("$.check_number", "BIGINT"),
}


def payload_fields(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fields: Mapping[str, tuple[str, str]] = DEFAULT_FIELDS,
) -> DataFrame:
    """Extract ``fields`` from each transaction's payload; missing or uncastable values are null."""
    field_cols = [
        document_field("payload", *spec).alias(name) for name, spec in fields.items()
    ]
    return _read_payloads(Warehouse(spark, data_dir, work_dir)).select(
        "seq", "txn_id", is_json_object("payload").alias("has_payload"), *field_cols
    )


def payload_timestamps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return authorisation timestamps, where present, and their day offset from ``txn_date``."""
    raw_timestamp = document_field("payload", "$.authorized_datetime")
    return (
        _read_payloads(Warehouse(spark, data_dir, work_dir))
        # Without explode, the payload would be parsed for both the filter and the projection.
        .withColumn("authorized_text", F.explode(F.array(raw_timestamp)))
        .filter("authorized_text IS NOT NULL")
        .withColumn("authorized_at", parse_iso_timestamp(F.col("authorized_text")))
        .withColumn("day_shift", F.datediff(utc_date("authorized_at"), "txn_date"))
        .select("seq", "txn_id", "authorized_text", "authorized_at", "day_shift")
    )


def _read_payloads(warehouse: Warehouse) -> DataFrame:
    return with_json_document(
        repartition_small_scan(warehouse.read(RAW_TXNS)), "raw_data", "payload"
    )
