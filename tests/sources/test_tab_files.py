from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hearthbook.sources.sheets import _CSV_OPTIONS, Sheet
from hearthbook.sources.warehouse import Warehouse


def read_tab_files(output_dir):
    return {
        path.parent.name: path.read_bytes() for path in Path(output_dir).glob("*/*.csv")
    }


def test_publish_matches_spark_csv_writer_bytes_without_calling_it(
    spark, data, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    texts = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "",
        None,
        "#1",
        "茶😀\t",
    ]
    df = spark.createDataFrame(
        list(enumerate(texts * 7)), "id INT, text STRING"
    ).selectExpr(
        "text AS first",
        "id",
        "DATE'2024-01-01' + nullif(id, 3) AS day",
        "CAST(-id / 8 AS DECIMAL(18,2)) AS amount",
        "text AS last",
        "'t' || id % 7 AS tab",
    )
    sorted_df = df.repartition(1).sortWithinPartitions("tab", "id")
    sorted_df.write.partitionBy("tab").options(**_CSV_OPTIONS).csv(
        str(tmp_path / "expected")
    )

    warehouse = Warehouse(spark, data(), tmp_path / "it's é 5%")
    sheet = Sheet(
        "out", {column: column for column in df.columns[:-1]}, {"id": F.asc}, "name"
    )
    with patch.object(DataFrameWriter, "csv", side_effect=AssertionError):
        sheet.publish(warehouse, df.withColumnRenamed("tab", "name"))
    [output_dir] = warehouse.folders("out")
    assert read_tab_files(output_dir) == read_tab_files(tmp_path / "expected")
    assert len(list(Path(output_dir).glob("*/*"))) == 7
