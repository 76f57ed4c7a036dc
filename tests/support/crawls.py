"""Helpers to write multi-file crawl datasets and measure bytes read. All bodies are synthetic."""

import random
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import make_arrow_table, make_df

FILES_SCHEMA = "url string, http_status int, content binary"
BODY_BYTES = 10_000


def url_of(n: int) -> str:
    return f"http://a.test/{n}.pdf"


def body_of(n: int) -> bytes:
    return random.Random(n).randbytes(BODY_BYTES)


def make_links_df(url_ids: Iterable[int]) -> DataFrame:
    return make_df(
        [(seq, "p", url_of(n), None) for seq, n in enumerate(url_ids)], "pdf_links"
    )


def write_crawl(
    output_dir: Path,
    n_files: int,
    rows_per_file: int,
    make_body: Callable[[int], bytes] = body_of,
) -> DataFrame:
    """Write a partitioned Parquet crawl dataset and return it as a DataFrame.

    Every partition uses the same file name. URLs are distributed round-robin.
    """
    for file_no in range(n_files):
        url_ids = range(file_no, n_files * rows_per_file, n_files)
        (output_dir / f"day={file_no}").mkdir(parents=True)
        rows = [(url_of(n), 200, make_body(n)) for n in url_ids]
        pq.write_table(
            make_arrow_table(rows, FILES_SCHEMA),
            output_dir / f"day={file_no}" / "bodies.parquet",
        )
    return SparkSession.active().read.parquet(str(output_dir))


@contextmanager
def bytes_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function returning the file bytes a local session has read since context entry."""

    def get_total_bytes() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    # Disable vectored reads, which bypass the Hadoop FileSystem counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", False)
    baseline = get_total_bytes()
    try:
        yield lambda: get_total_bytes() - baseline
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
