import pytest

from hearthbook.operators import places
from hearthbook.session import materialise
from tests.support import collect_row_multiset


@pytest.mark.parametrize("most_blocks", [1000, 0], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("condition", ["hash(id) % 3 = 0", "id < 0"])
def test_filter_by_position_returns_exactly_the_selected_rows(
    spark, monkeypatch, most_blocks, condition
):
    monkeypatch.setattr(places, "_MOST_BROADCAST_BLOCKS", most_blocks)
    source_df = materialise(
        spark.range(0, 27_000, 1, 3).selectExpr("nullif(id % 10000, 7) AS id")
    )
    indexed_df = places.with_row_position(source_df)
    selected_df = indexed_df.filter(condition)
    assert collect_row_multiset(
        places.filter_by_position(indexed_df, selected_df.union(selected_df))
    ) == collect_row_multiset(source_df.filter(condition))
