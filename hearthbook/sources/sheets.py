"""Export sorted CSV files with headers for users to load into a spreadsheet."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup_join, salted_lookup_join
from hearthbook.operators.ordered import assign_slices, number_rows
from hearthbook.session import (
    resolve_hadoop_path,
    materialise_with_count,
    get_parallelism,
)
from hearthbook.sources.tab_files import write_tab_files
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import Table

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On local disk Hadoop writes a checksum next to each file, so edited files would fail verification.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Most file systems limit names to 255 bytes.
_MAX_FOLDER_NAME_LENGTH = 200

# Spark's partition folder name for an empty value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MANIFEST_SCHEMA = {"tab": "STRING", "row_count": "BIGINT", "digest": "DECIMAL(38,0)"}


@dataclass(frozen=True)
class Sheet:
    """A CSV export defined by its name, heading-to-column mapping and sort order.

    If ``tab`` is set, output is partitioned by that column into ``tab=<name>`` folders. A large tab
    is written by multiple tasks; reading its files in name order preserves the sort order.

    Each delivery is a new folder containing only the tabs that need reloading into the
    spreadsheet. :meth:`tabs` returns the location of each tab's current files.
    """

    name: str
    headings: Mapping[str, str]
    order: Mapping[str, Callable[[str], Column]]
    tab: str | None = None

    def publish(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Update the sheet, writing only the tabs whose digest has changed."""
        if not self.tab:
            self._write(warehouse, self._ranged(df))
        elif not warehouse.has_written(self._delivered):
            self._record(
                warehouse, self._contents(df), self._write(warehouse, self._ranged(df))
            )
        else:
            manifest = self._contents(df).join(
                warehouse.read(self._delivered), list(_MANIFEST_SCHEMA), "left"
            )
            manifest, num_changed = materialise_with_count(manifest, "delivery IS NULL")
            delivery = None
            if num_changed:
                changed_tabs = manifest.filter("delivery IS NULL").selectExpr(
                    f"tab AS {self.tab}"
                )
                pending_df = salted_lookup_join(
                    df, changed_tabs, self.tab, "left_semi", list(self.order)
                )
                delivery = self._write(warehouse, self._ranged(pending_df))
            self._record(warehouse, manifest, delivery)

    def publish_numbered(
        self, warehouse: Warehouse, df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Rewrite all tabs and return the exported rows with ``row_no`` and ``extra_columns``."""
        num_partitions = get_parallelism(warehouse.spark)
        sliced_df = assign_slices(df, [self.tab], self._ordering(), num_partitions)
        delivery = self._write(
            warehouse, sliced_df.repartitionById(num_partitions, "_slice")
        )
        self._record(warehouse, self._contents(sliced_df), delivery)
        numbered_df = number_rows(sliced_df, [self.tab], self._ordering(), "row_no")
        return numbered_df.select(
            self.tab, "row_no", *self.headings.values(), *extra_columns
        )

    def tabs(self, warehouse: Warehouse) -> DataFrame:
        """Return each tab's name, ``row_count`` and the ``folder`` holding its current files."""
        root = F.lit(f"{warehouse.work_dir}/{self.name}/")
        folder = F.concat(
            root, "delivery", F.lit("/tab="), _partition_value("tab")
        ).alias("folder")
        return warehouse.read(self._delivered).select(
            F.col("tab").alias(self.tab), "row_count", folder
        )

    @property
    def _delivered(self) -> Table:
        return Table(
            f"{self.name}_delivered", {**_MANIFEST_SCHEMA, "delivery": "STRING"}
        )

    def _contents(self, df: DataFrame) -> DataFrame:
        """Compute each tab's digest as a sum of row hashes, to avoid shuffling or sorting rows."""
        columns = list(dict.fromkeys([*self.headings.values(), *self.order]))
        # xxhash64 skips nulls, so hash each column's null indicator as well.
        row_hash = F.xxhash64(
            F.lit(",".join(self.headings)), *columns, *map(F.isnull, columns)
        )
        return df.groupBy(F.col(self.tab).alias("tab")).agg(
            F.count("*").alias("row_count"),
            F.sum(row_hash.cast("DECIMAL(28,0)")).alias("digest"),
        )

    def _record(
        self, warehouse: Warehouse, manifest: DataFrame, delivery: str | None
    ) -> None:
        """Save the manifest after the files are written, setting ``delivery`` where missing."""
        previous_delivery = (
            "delivery" if "delivery" in manifest.columns else F.lit(None)
        )
        updated_manifest = manifest.withColumn(
            "delivery", F.coalesce(previous_delivery, F.lit(delivery))
        )
        warehouse.replace(self._delivered, updated_manifest)

    def _ranged(self, df: DataFrame) -> DataFrame:
        sort_columns = [*([self.tab] if self.tab else []), *self._ordering()]
        return df.repartitionByRange(get_parallelism(df.sparkSession), *sort_columns)

    def _write(self, warehouse: Warehouse, partitioned_df: DataFrame) -> str:
        partition_columns = ["tab"] if self.tab else []
        if self.tab:
            partitioned_df = partitioned_df.withColumn(
                "tab", _partition_value(self.tab)
            )
        column_types = dict(partitioned_df.dtypes)
        cell_exprs = [
            (
                f"initcap(string({column})) AS `{heading}`"
                if column_types[column] == "boolean"
                else f"{column} AS `{heading}`"
            )
            for heading, column in self.headings.items()
        ]
        sorted_df = partitioned_df.sortWithinPartitions(
            *partition_columns, *self._ordering()
        )
        output_df = sorted_df.selectExpr(*cell_exprs, *partition_columns)

        def write_csv(folder: str) -> None:
            file_system, path = resolve_hadoop_path(warehouse.spark, folder)
            uri = file_system.makeQualified(path).toUri()
            if self.tab and uri.getScheme() == "file":
                file_system.mkdirs(path)
                write_tab_files(output_df, uri.getPath(), _CSV_OPTIONS)
            else:
                writer = output_df.write.partitionBy(*partition_columns)
                writer.options(**_CSV_OPTIONS, **_WITHOUT_CHECKSUM_FILES).csv(folder)

        return warehouse.publish(self.name, write_csv).rpartition("/")[2]

    def _ordering(self) -> list[Column]:
        return [direction(column) for column, direction in self.order.items()]


def encode_tab_name(name: Column | str) -> Column:
    """Encode a tab name for any file system: URL-encoded with ``~`` for ``%``, hashed if long."""
    encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%"), F.lit("~"))
    truncated = F.concat(
        F.substring(encoded, 1, 100), F.lit("~~"), F.sha2(encoded, 256)
    )
    return F.when(F.length(encoded) <= _MAX_FOLDER_NAME_LENGTH, encoded).otherwise(
        truncated
    )


def tab_name(folder: Column) -> Column:
    """Decode a folder name from :func:`encode_tab_name`, or return it as is if decoding fails."""
    return F.coalesce(F.try_url_decode(F.translate(folder, "~", "%")), folder)


def with_full_tab_names(df: DataFrame, full_names: DataFrame) -> DataFrame:
    """Replace each truncated ``tab_name`` with its match in ``full_names``, if any."""
    name_lookup = (
        full_names.toDF("full_name")
        .distinct()
        .withColumn("tab_name", encode_tab_name("full_name"))
    )
    truncated_names = name_lookup.filter(F.col("tab_name").contains("~~"))
    joined_df = lookup_join(df, truncated_names, "tab_name", "left")
    return joined_df.withColumn("tab_name", F.coalesce("full_name", "tab_name")).drop(
        "full_name"
    )


def _partition_value(column: str) -> Column:
    return F.when(F.col(column) != "", encode_tab_name(column)).otherwise(
        _DEFAULT_PARTITION
    )
