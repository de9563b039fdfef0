from hearthbook.operators.neighbours import _with_salt_counts
from tests.support import values


def test_salt_count_scales_with_search_size_up_to_a_limit(spark):
    def get_salt_counts(num_queries, num_blocks):
        band_df = spark.createDataFrame(
            [(num_queries, num_blocks)], "visitors BIGINT, blocks BIGINT"
        )
        return values(_with_salt_counts(band_df, 1000), "lanes")

    assert get_salt_counts(3000, 1) == [(3,)]
    assert get_salt_counts(800_000, 500) == [(100,)]
