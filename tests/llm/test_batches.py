import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.llm.batches import CHUNK_BYTES, flat_map, with_batch_columns

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_without_truncating_long_texts(spark):
    sizes = [100_000] * 200 + [3 * CHUNK_BYTES]
    texts = spark.range(len(sizes), numPartitions=1).selectExpr(
        f"repeat('x', if(id < 200, {sizes[0]}, {sizes[-1]})) AS text"
    )
    text_sizes = with_batch_columns(
        texts, ["text"], lambda text: [pc.binary_length(text)], "size LONG"
    )
    assert [row.size for row in text_sizes.select("size").collect()] == sizes

    batch_sizes = texts.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size LONG",
    )
    assert max(row.size for row in batch_sizes.collect()[:-1]) < 3 * CHUNK_BYTES


def test_flat_map_does_not_modify_session_config(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: "1000"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    flat_map(
        spark.range(1).selectExpr("'x' AS text"), lambda text: [text], "text STRING"
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
