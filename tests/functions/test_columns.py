import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from hearthbook.functions import parsing
from hearthbook.functions.csv_text import csv_fields, split_csv_records
from hearthbook.functions.json_text import (
    document_field,
    is_json_object,
    parse_json_document,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that a column function maps each key of ``cases`` to its value."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases, as_text=False):
        input_df = spark.range(1).select(
            F.explode(F.array(*map(F.lit, cases))).alias("text")
        )
        result_col = column_fn(F.col("text"))
        result_df = input_df.select(
            "text", result_col.cast("STRING") if as_text else result_col
        )
        assert dict(result_df.collect()) == cases

    return assert_cases


def test_plain_decimal_rounds_to_cents_half_away_from_zero(check):
    valid = {"2.675": "2.68", "-2.675": "-2.68", "-0.004": "0.00", "007": "7.00"}
    valid |= {"1." + "4" * 60 + "9": "1.44", "9" * 15 + ".995": "1" + "0" * 15 + ".00"}
    invalid = [
        "$14.20",
        "1,000",
        "5.",
        ".5",
        "+5",
        " 5",
        "5\n",
        "1e2",
        "1" * 16,
        "٥",
        "",
        None,
    ]
    check(parsing.plain_decimal, valid | dict.fromkeys(invalid), as_text=True)


def test_calendar_date_returns_null_for_invalid_or_partial_dates(check):
    valid = {"2024-02-29": "2024-02-29", "12/31/2023": "2023-12-31"}
    invalid = [
        "2023-02-30",
        "31/12/2023",
        "1/2/2024",
        "2024",
        "2024-01-01T00:00",
        "0000-01-01",
        None,
    ]
    check(parsing.calendar_date, valid | dict.fromkeys(invalid), as_text=True)


def test_timestamps_truncate_to_seconds_and_convert_to_utc_dates(check):
    epoch_seconds = {
        "1970-01-01T00:00:01.999999999999Z": 1,
        "1970-01-01T00:00:00-05:00": 18000,
    }
    epoch_seconds |= {
        "1969-12-31T23:59:59.9Z": -1,
        "1970-01-01T00:00:00": None,
        "unknown": None,
    }
    check(lambda text: F.unix_seconds(parsing.parse_iso_timestamp(text)), epoch_seconds)
    utc_dates = {
        "2024-06-01T23:59:59Z": "2024-06-01",
        "1970-01-01T00:30:00+01:00": "1969-12-31",
    }
    check(
        lambda text: parsing.utc_date(parsing.parse_iso_timestamp(text)),
        utc_dates,
        as_text=True,
    )


def test_is_json_object_accepts_only_well_formed_objects(check):
    # The malformed inputs are synthetic.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        "{},{}",
        '{"a": ',
        "{'a': 1}",
        "[{}]",
        "3",
        "null",
        "",
        None,
    ]
    cases = dict.fromkeys(["{}", ' {"any_field": [1]}\n'], True) | dict.fromkeys(
        invalid, False
    )
    check(lambda text: is_json_object(parse_json_document(text)), cases)


def test_json_numbers_preserve_precision(check):
    def make_extractor(data_type):
        return lambda text: document_field(parse_json_document(text), "$.n", data_type)

    integers = {'{"n": 7}': 7, '{"n": 7.0}': 7, '{"n": 7.5}': None, '{"n": 1e30}': None}
    check(
        make_extractor("BIGINT"),
        integers | {'{"N": 7}': None, '{"n": true}': None, '{"n": [7]}': None},
    )
    decimals = {
        '{"n": 1234567890123456.78}': "1234567890123456.78",
        '{"n": 1.5e2}': "150.00",
    }
    check(
        make_extractor("DECIMAL(18,2)"), decimals | {'{"n": false}': None}, as_text=True
    )


def split_file(text):
    return F.transform(split_csv_records(text), csv_fields)


def test_csv_round_trips_stdlib_writer_output(check):
    rng = random.Random(2)
    cases = {}
    for _ in range(60):
        records = [
            [
                "".join(rng.choices('a,"\n é\\', k=rng.randrange(5)))
                for _ in range(n_fields)
            ]
            for n_fields in rng.choices(range(1, 5), k=rng.randrange(5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
        cases[buffer.getvalue()] = records
    check(split_file, cases)


def test_csv_skips_bom_and_empty_lines_and_parses_long_fields(check):
    long_field = 'a"\n' * 40_000
    cases = {
        "\ufeffa,b\r\n\r\n\n1,": [["a", "b"], ["1", ""]],
        ' \n5" nails,x\ny\rz': [[" "], ['5" nails', "x"], ["y\rz"]],
        '"' + long_field.replace('"', '""') + '",end': [[long_field, "end"]],
    }
    check(split_file, cases)
