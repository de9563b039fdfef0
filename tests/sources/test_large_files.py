"""Tests for chunked reads, using synthetic files with deliberately malformed quoting."""

import random

from hearthbook import jobs
from hearthbook.plans.statements.lines import LINE_COLUMNS
from hearthbook.sources.drop_files import Field, read_records
from hearthbook.sources.inbox import read_files
from hearthbook.sources.large_files import read_in_parts
from tests.support import collect_row_multiset, make_drop_file_rows, values


def test_chunked_read_matches_whole_file_read(spark, configure, tmp_path):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\n\n",
        " ",
    ]
    (tmp_path / "a+b 50% é").mkdir()
    for file_no in range(120):
        prefix = rng.choice(["", "﻿", "\n", "a,b\n"])
        text = prefix + "".join(rng.choices(tokens, k=rng.randrange(90)))
        (tmp_path / "a+b 50% é" / f"{file_no}.csv").write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )

    def collect_records(files_df):
        records_df = read_records(files_df, {"a": Field()})
        return values(records_df, "file_path", "record_no", "record", "reason", "a")

    expected = collect_records(read_files(spark, str(tmp_path)))
    assert len(expected) > 500
    assert (
        collect_records(read_in_parts(spark, str(tmp_path), records_per_part=3))
        == expected
    )


def test_quoted_field_can_span_multiple_splits(
    spark, configure, as_on_a_cluster, tmp_path
):
    memo = "\n".join(["not,a,record", ""] * 60)
    (tmp_path / "memos.csv").write_text(
        f'a,b\n"{memo}",1\n\nnext,2\n"{memo}",3\nlast,4\n'
    )
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    records_df = read_records(
        read_in_parts(spark, str(tmp_path), 2), {"a": Field(), "b": Field()}
    )
    expected = [(0, memo, "1"), (1, "next", "2"), (2, memo, "3"), (3, "last", "4")]
    assert values(records_df, "record_no", "a", "b") == expected


def test_large_statement_produces_same_keys_when_chunked(spark, data, tmp_path):
    lines = [f'2024-01-{n % 28 + 1:02},"TOLL\r\n{n % 5}",,2.50' for n in range(9000)]
    text = "\r\n".join(
        ["Date,Description,Extended Details,Amount", *lines, "soon,BAD,,1"]
    )
    path = "statements/card_plain/P/all.csv"
    input_dir = tmp_path / "downloads"
    (input_dir / path).parent.mkdir(parents=True)
    (input_dir / path).write_bytes(text.encode())

    [(max_chunk_length,)] = values(
        read_in_parts(spark, str(input_dir)), "max(length(file_text))"
    )
    assert max_chunk_length < len(text) / 4
    expected_df = jobs.import_statements(
        spark, data(drop_files=make_drop_file_rows({path: text}))
    )
    imported = collect_row_multiset(jobs.import_statement_folder(spark, str(input_dir)))
    assert len(imported) == 9000 and imported == collect_row_multiset(
        expected_df.select(LINE_COLUMNS)
    )
