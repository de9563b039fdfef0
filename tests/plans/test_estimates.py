"""Sketches stay within their error bounds, and predictions generalise to held-out rows."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs
from hearthbook.operators.neighbours import IndexShape
from hearthbook.plans.audit.sql import EXACT_DISTINCT_COUNTS
from hearthbook.plans.categories.label_index import label_index
from hearthbook.plans.categories.merchants import build_merchant_phrases, with_merchants
from hearthbook.plans.categories.predict import find_training_neighbours
from hearthbook.plans.categories.sql import CLOSE_LABELS, CONFUSION_TABLE
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import LEDGER, RAW_TXNS
from tests.brute_force import edit_distance
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    collect_row_multiset,
    connect,
    make_drop_file_rows,
    get_sample_dir,
    values,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd rows", "many values"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir("sf0.1")
    if request.param == "odd rows":
        return write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseRowGenerator(4).tables()
        )
    # Cardinality exceeds every sketch's capacity, with a few values near the frequency threshold.
    rng = random.Random(4)
    names = [
        f"often {count}" for count in (390, 450, 500, 510, 9000) for _ in range(count)
    ]
    names += [f"once {n}" for n in range(100_000 - len(names))]
    defaults = {"txn_date": "2024-01-01", "txn_cat": "", "txn_cat_flag": False}
    rows = [
        {
            **defaults,
            "txn_id": str(n),
            "txn_name": name,
            "txn_amount": f"{rng.randrange(10**7)}.01",
        }
        for n, name in enumerate(rng.sample(names, len(names)))
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"), raw_txns=rows, ledger_txns=rows
    )


def run_sql(data_dir, sql):
    return connect(data_dir).execute(sql).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sorted(run_sql(data_dir, EXACT_DISTINCT_COUNTS))
    estimates = values(jobs.approx_distinct_profile(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = "SELECT txn_cat, list_sort(list(txn_amount)) FROM ledger_txns WHERE txn_amount > 0"
    amounts = dict(run_sql(data_dir, f"{sql} GROUP BY 1"))
    for label, count, *estimates in jobs.approx_amount_quantiles(
        spark, data_dir
    ).collect():
        sorted_amounts = amounts.pop(label)
        assert count == len(sorted_amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not amounts


def test_finds_all_frequent_descriptions_with_counts_within_tolerance(spark, data_dir):
    sql = "SELECT txn_name, count(*) FROM ledger_txns WHERE NOT txn_cat_flag AND txn_name NOT NULL"
    counts = dict(run_sql(data_dir, f"{sql} GROUP BY 1"))
    row_count = sum(counts.values())
    estimates = dict(jobs.approx_frequent_descriptions(spark, data_dir).collect())
    assert estimates.keys() >= {
        name for name, count in counts.items() if count >= 0.005 * row_count
    }
    for name, estimate in estimates.items():
        assert (
            counts[name] >= 0.004 * row_count
            and abs(estimate - counts[name]) <= 0.001 * row_count
        )


def test_approximate_search_has_high_recall_even_with_small_blocks(spark):
    data_dir = get_sample_dir("sf0.01")
    exact = run_sql(
        data_dir, f"SELECT txn_name, edit_distance FROM ({CLOSE_LABELS}) ORDER BY 2"
    )
    max_distances = dict(exact)
    names = dict(run_sql(data_dir, "SELECT seq, txn_name FROM training_labels"))
    warehouse = Warehouse(spark, data_dir)
    small_block_df = find_training_neighbours(
        warehouse.read(LEDGER),
        label_index(warehouse),
        max_distance=5,
        any_tie=True,
        shape=IndexShape(block_size=16),
    ).selectExpr(
        "txn_name", "inline(neighbours) AS (edit_distance, train_seq, text, label)"
    )
    approx_small_block_df = jobs.approx_nearest_labels(spark, data_dir, block_size=16)
    for df in (
        jobs.approx_nearest_labels(spark, data_dir),
        small_block_df,
        approx_small_block_df,
    ):
        matches = values(df, "txn_name", "train_seq", "edit_distance")
        assert len(set(matches)) == len(matches)
        assert all(
            edit_distance(name, names[seq]) == distance <= 5
            for name, seq, distance in matches
        )
        assert sum(
            distance <= max_distances[name] for name, _, distance in matches
        ) >= 0.9 * len(exact)


def test_approximate_search_matches_exact_distances_on_edge_cases(spark, data):
    data_dir = data(**EdgeCaseRowGenerator(4).tables())
    exact = run_sql(data_dir, f"SELECT txn_name, edit_distance FROM ({CLOSE_LABELS})")
    matches_df = jobs.approx_nearest_labels(spark, data_dir)
    assert values(matches_df, "txn_name", "edit_distance") == sorted(exact)


def test_model_predicts_from_tokens_and_falls_back_to_majority_class(
    spark, data, work_dir
):
    examples = [
        ("LUNE CAFÉ #12", "Dining"),
        ("HERON CAFÉ", "Dining"),
        ("ACE FUEL", "Gas"),
    ]
    examples += [("ACE FUEL", ""), ("ACE FUEL", None), (None, "Gas"), (None, "Gas")]
    expected = {
        "pos 01/02 fuel 77": "Gas",
        "New Cafe": "Dining",
        "🍜": "Dining",
        "": "Dining",
    }
    data_dir = data(
        training_labels=[
            {"txn_id": "old", "txn_name": n, "txn_cat": c} for n, c in examples
        ],
        ledger_txns=[{"txn_id": "new", "txn_name": name} for name in (*expected, None)]
        + [{"txn_id": "old", "txn_name": "ACE FUEL"}],
    )
    with pytest.raises(FileNotFoundError, match="No category model"):
        jobs.score_categories(spark, data_dir, work_dir)
    scores_df = jobs.train_category_model(spark, data_dir, work_dir)
    assert values(scores_df, "txn_name", "predicted_cat") == sorted(expected.items())


def test_saved_model_accuracy_is_comparable_to_knn_baseline(spark, work_dir):
    data_dir = get_sample_dir("sf0.01")
    scores_df = jobs.train_category_model(spark, data_dir, work_dir)
    assert all(
        row.predicted_cat and 0 <= row.confidence <= 1 for row in scores_df.collect()
    )
    assert collect_row_multiset(
        jobs.score_categories(spark, data_dir, work_dir)
    ) == collect_row_multiset(scores_df)

    accuracy_expr = (
        "sum(row_count) FILTER (actual_cat = predicted_cat) / sum(row_count)"
    )
    sql = f"SELECT sum(row_count), {accuracy_expr} FROM ({CONFUSION_TABLE})"
    [(test_count, knn_accuracy)] = run_sql(data_dir, sql)
    [report] = (
        Warehouse(spark, data_dir, work_dir)
        .read_output("category_model_accuracy")
        .collect()
    )
    assert report.tested == test_count >= 100
    assert report.accuracy >= knn_accuracy - 0.05


def test_merchants_are_recognised_on_held_out_accounts(spark):
    txns_df = (
        Warehouse(spark, get_sample_dir("sf0.01"))
        .read(RAW_TXNS)
        .filter("merchant_name IS NOT NULL")
    )
    is_held_out = F.pmod(F.xxhash64("account_id"), F.lit(4)) == 0
    test_df = txns_df.filter(is_held_out).selectExpr(
        "txn_name", "merchant_name AS truth"
    )
    predictions = with_merchants(
        test_df, build_merchant_phrases(txns_df.filter(~is_held_out))
    ).collect()
    known_merchants = {
        merchant for [merchant] in values(txns_df.filter(~is_held_out), "merchant_name")
    }
    known_count = sum(row.truth in known_merchants for row in predictions)
    predicted_count = sum(row.merchant_name is not None for row in predictions)
    correct_count = sum(row.merchant_name == row.truth for row in predictions)
    assert (
        known_count > 300
        and correct_count >= 0.97 * known_count
        and correct_count >= 0.99 * predicted_count
    )


def test_merchants_are_inferred_only_when_a_known_phrase_matches(spark, data):
    examples = {
        "BLUE HERON COFFEE #12": "Blue Heron Coffee",
        "BHC ONLINE 55": "Blue Heron Coffee",
    }
    examples |= {
        "CAFÉ LUNE": "Café Lune",
        "CHECK 1": "Ace",
        "CHECK 2": "Blue Heron",
        "77": "77",
    }
    expected = {
        "POS 01/02 blue  heron coffee NORTH": "Blue Heron Coffee",
        "BLUE HERON COF": "Blue Heron Coffee",
        "BHC ONLINE 9": "Blue Heron Coffee",
        "CAFE\u0301 LUNE*QXZWVB": "Café Lune",
        **dict.fromkeys(["CHECK 3", "PALACE", "TRANSFER RECEIVED", "12", "", None]),
    }
    rows = [
        {"txn_name": name, "merchant_name": merchant}
        for name, merchant in examples.items()
    ]
    rows += [{"txn_name": name, "account_id": "MANUAL_1"} for name in expected]
    data_dir = data(
        raw_txns=[{**row, "txn_id": str(n)} for n, row in enumerate(rows)],
        drop_files=make_drop_file_rows(
            {"statements/card_plain/c/1.csv": "Date,Description\n2024-01-01,ACE 4"}
        ),
    )
    actual = values(
        jobs.infer_merchants(spark, data_dir), "origin", "txn_name", "merchant_name"
    )
    assert actual[-1] == ("statement", "ACE 4", "Ace")
    assert {
        name: merchant for origin, name, merchant in actual if origin == "manual"
    } == expected
