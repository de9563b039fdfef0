import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthbook.llm.configurations import (
    find_best_configurations,
    plan_packing,
    solve_relaxation,
)
from hearthbook.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces
from hearthbook.llm.pretokens import TOKEN_ID, get_tokenizer_path
from hearthbook.llm.queries import TOKENIZER
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    rows_of,
    build_rows_with_edge_cases,
)


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 24), st.sampled_from([1, 2, 7, 1000, 10**11])))
def test_plan_packs_each_piece_once_within_capacity(histogram):
    packed_counts = Counter()
    for lengths, count in plan_packing(histogram, 24, pricings=5).items():
        assert 0 < sum(lengths) <= 24 and count > 0
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_plan_is_near_optimal_on_first_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(solve_relaxation(histogram, 100, 40).values()) == pytest.approx(
        9000, rel=0.002
    )
    assert 9000 <= sum(plan_packing(histogram, 100).values()) <= 9010


def test_small_plans_are_within_one_sequence_of_exhaustive_search():
    def find_min_bins(lengths, loads=()):
        if not lengths:
            return len(loads)
        first, *rest = lengths
        options = [
            (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
        ]
        return min(
            find_min_bins(rest, option)
            for option in (*options, (*loads, first))
            if max(option) <= 24
        )

    rng = random.Random(0)
    cases = [rng.choices(range(3, 20), k=8) for _ in range(60)]
    excess = [
        sum(plan_packing(Counter(case), 24).values()) - find_min_bins(case)
        for case in cases
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 6


def test_lognormal_lengths_pack_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 1024 + 1
    plan = plan_packing(Counter(lengths.tolist()), 1024)
    assert sum(plan.values()) <= 1.001 * lengths.sum() / 1024


def test_pricing_finds_best_configuration_for_each_length():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 0.35, 0.4, 0.6
    assert find_best_configurations(prices, np.array([3, 4, 7])) == [
        (4, 3, 3),
        (4, 3, 3),
        (7, 3),
    ]


def test_split_pack_and_assemble_are_lossless_on_edge_cases(spark, as_on_a_cluster):
    rng, capacity = random.Random(4), 64
    texts = [" ".join(generate_words(rng, rng.randrange(60))) for _ in range(150)]
    rows = build_rows_with_edge_cases(
        [*texts, *["same"] * 90, " a" * 63, " a" * 64, " a" * 127]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN_ID
        )
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                doc_id, piece, start, stop - start, ids[start:stop].tobytes(), "mine"
            ] += 1

    pieces = cut_into_pieces(
        create_documents_df(spark, rows, "length"),
        get_tokenizer_path(TOKENIZER),
        capacity,
    )
    extra_columns = {name: F.lit("mine") for name in ("row", "offset", "number")}
    packed = pack_pieces(pieces.withColumns(extra_columns), capacity)
    assert (
        rows_of(packed, "doc_id", "piece", "start", "length", "token_ids", "row")
        == expected
    )

    sequences = dict(
        assemble_sequences(packed).select("sequence_id", "token_ids").collect()
    )
    total_tokens = sum(key[3] * count for key, count in expected.items())
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= math.ceil(total_tokens / capacity) + 1
    assert max(map(len, sequences.values())) == 4 * capacity
    placements = packed.select("sequence_id", "offset", "token_ids").collect()
    assert len({placement[:2] for placement in placements}) == len(placements)
    assert all(
        sequences[seq_id][4 * offset :].startswith(ids)
        for seq_id, offset, ids in placements
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    pieces = spark.createDataFrame(
        [(1, 0, length)], "doc_id LONG, piece INT, length LONG"
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(pieces, 8)


def test_empty_input(spark):
    pieces = cut_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []
