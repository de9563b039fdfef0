import pytest
from pyspark.sql import functions as F

from hearthbook.sources.sheets import (
    Sheet,
    encode_tab_name,
    tab_name,
    with_full_tab_names,
)
from hearthbook.sources.warehouse import Warehouse
from tests.support import read_tabs

SHEET = Sheet(
    "out", {"No.": "id", "Free Text": "text", "Done": "done"}, {"id": F.desc}, "name"
)


@pytest.fixture
def books(spark, data, work_dir):
    return Warehouse(spark, data(), work_dir)


def test_publish_sorts_rows_and_preserves_values_for_any_tab_name(spark, books):
    names = ["hot"] * 8 + ["50/50 'été' 100%", "..", "a=b*", "", "Hot"]
    texts = [" padded ", 'say "hi", twice', "two\nlines", "back\\slash", ""]
    rows = [(n, texts[n % 5], n % 2 == 0, names[n % 13]) for n in range(400)]
    schema = "id INT, text STRING, done BOOLEAN, name STRING"
    SHEET.publish(books, spark.createDataFrame(rows, schema))
    assert read_tabs(books, "out") == {
        tab: [
            list(SHEET.headings),
            *([*map(str, row[:3])] for row in rows[::-1] if row[3] == tab),
        ]
        for tab in names
    }


def test_full_tab_name_is_restored_from_truncated_directory_name(spark):
    names_df = spark.createDataFrame([("茶*" * 200,), ("a/b",)], "name STRING")
    tabs_df = names_df.select(
        "name", tab_name(encode_tab_name("name")).alias("tab_name")
    )
    assert all(
        row.name == row.tab_name
        for row in with_full_tab_names(tabs_df, names_df).collect()
    )


def test_long_names_do_not_collide_and_republish_overwrites_all_tabs(spark, books):
    df = spark.range(2).selectExpr("id", "'x' AS text", "true AS done")
    SHEET.publish(books, df.withColumn("name", F.expr("repeat('茶*', 200) || id")))
    assert len(read_tabs(books, "out")) == 2
    SHEET.publish(books, df.filter("id = 1").withColumn("name", F.lit("short")))
    assert read_tabs(books, "out") == {
        "short": [list(SHEET.headings), ["1", "x", "True"]]
    }
