"""Test that Python workers hold only a slice of their input in memory. All data is synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from foliomill.operators.annotating import annotated_sentences
from foliomill.operators.decoding import Decoder
from foliomill.sources.batches import SLICE_BYTES, materialize_in_slices, iter_slices

ROW_BYTES = 100_000
N_ROWS = 120


def make_wide_df(spark):
    text = F.rpad(F.concat(F.lit("%PDF-"), "id"), ROW_BYTES, "x")
    return spark.range(N_ROWS, numPartitions=1).withColumn("text", text)


def test_slices_preserve_rows_and_order_regardless_of_row_size():
    texts = ["a", None, "b" * 3 * SLICE_BYTES, "", "c"]
    slices = list(iter_slices(pa.array(texts), pa.array(range(5))))
    assert [row for columns in slices for row in zip(*columns)] == list(
        zip(texts, range(5))
    )
    assert [[texts[2]], [2]] in slices


def test_decoder_memory_is_bounded(spark):
    class CountedText(str):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    class CountingReader:
        encrypted, declared_pages, page_count = False, 1, 1

        def __init__(self, content):
            CountedText.alive += 1

        def text(self, page_no):
            return CountedText(CountedText.alive)

    files = make_wide_df(spark).select(
        "id", F.col("text").cast("binary").alias("content")
    )
    decoded = Decoder(CountingReader).extract(files, "id", annotations=False)
    live_counts = [int(row.text) for row in decoded.collect()]
    assert (
        len(live_counts) == N_ROWS and max(live_counts) * ROW_BYTES <= 2 * SLICE_BYTES
    )


def test_annotator_memory_is_bounded(spark):
    class MemoryTrackingAnnotator:
        def __init__(self):
            tracemalloc.start()

        def annotate(self, text, properties):
            mention = {
                "text": text,
                "characterOffsetEnd": tracemalloc.get_traced_memory()[0],
            }
            return {"sentences": [{"entitymentions": [mention]}]}

        def close(self):
            tracemalloc.stop()

    traced_bytes = annotated_sentences("text", MemoryTrackingAnnotator)[0][0][
        "char_end"
    ]
    memory_samples = [
        n_bytes for (n_bytes,) in make_wide_df(spark).select(traced_bytes).collect()
    ]
    assert len(memory_samples) == N_ROWS and max(memory_samples) <= 5 * SLICE_BYTES


def test_materialize_in_slices_limits_batch_size_and_restores_session_config(spark):
    @F.arrow_udf("long")
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    sizes_df = make_wide_df(spark).select(get_batch_size("text").alias("n"))
    batch_sizes = [row.n for row in materialize_in_slices(sizes_df).collect()]
    assert (
        len(batch_sizes) == N_ROWS and max(batch_sizes) * ROW_BYTES <= 2 * SLICE_BYTES
    )
    assert sizes_df.collect()[0].n == N_ROWS
