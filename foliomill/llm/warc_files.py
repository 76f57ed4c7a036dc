"""Read and write standard WARC files, either uncompressed or with one gzip member per record.

The executors stream the files through Arrow, so the paths must be accessible from every executor.
"""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.llm.batches import iter_batch_slices
from foliomill.llm.warc_records import RECORD_SCHEMA
from foliomill.operators.partitioning import estimate_task_count
from foliomill.sources.batches import iter_content_batches
from foliomill.sources.listing import list_files, open_folder
from foliomill.workspace import list_paths, make_folder, materialize, qualify_path

TARGET_FILE_BYTES = 256 << 20
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^content-type:[ \t]*application/http")


def write_warc_files(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES, level: int = 3
) -> DataFrame:
    """Write records to ``.warc.gz`` files in a new or empty folder and return each ``file`` name.

    Each task writes its own partition and rolls over to a new file after ``file_bytes``. Files are
    renamed to their final name only when complete, and a retried task overwrites its own files.
    Null payloads are treated as empty, rows with a null ``head`` are skipped, and an empty input
    produces no files.
    """
    spark = records.sparkSession
    folder = qualify_path(spark, folder)
    if list_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    serialized = F.concat(
        "head", F.coalesce("payload", F.lit(b"")), F.lit(_HEADER_TERMINATOR)
    )
    # Sort deterministically so that every task attempt splits its files at the same records.
    ordered = records.filter(F.isnotnull("head")).sortWithinPartitions(
        F.xxhash64("head"), "payload"
    )
    write_partition = partial(_write_files, folder, file_bytes, level)
    return materialize(
        ordered.select(serialized).mapInArrow(write_partition, "file string")
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files under ``folder``, numbered per file.

    A truncated or malformed file raises an error that includes its path.
    """
    folder = qualify_path(spark, folder)
    files = list_files(spark, folder).filter(F.col("path").rlike(r"\.warc(\.gz)?\z"))
    repartitioned = files.repartition(max(files.count(), estimate_task_count(files)))
    schema = StructType.fromDDL(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        records = (record for path in paths for record in _read_file(folder, path))
        return iter_content_batches(records, schema, "payload")

    return repartitioned.mapInArrow(read_partition, schema)


def _write_files(
    folder: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, task = open_folder(folder), TaskContext.get()
    records = (
        record
        for batch in batches
        for (chunk,) in iter_batch_slices(batch)
        for record in chunk
    )
    for file_no, first_record in enumerate(records):
        name = f"part-{task.partitionId():06d}-{file_no:04d}.warc.gz"
        temp_name = f"{name}.{task.taskAttemptId()}.open"
        with fs.open_output_stream(
            temp_name, compression=None, buffer_size=1 << 20
        ) as sink:
            for record in chain([first_record], records):
                sink.write(gzip.compress(record, level, mtime=0))
                if sink.tell() >= file_bytes:
                    break
        fs.move(temp_name, name)
        yield pa.record_batch({"file": [name]})


def _read_file(folder: str, path: str) -> Iterator[tuple]:
    compression = "gzip" if path.endswith(".gz") else None
    with open_folder(folder).open_input_stream(path, compression=compression) as source:
        try:
            for record_no, record in enumerate(
                _split_records(io.BufferedReader(source, 1 << 20))
            ):
                yield path, record_no, *record
        except (ValueError, OSError) as error:
            raise ValueError(f"cannot read {path}: {error}") from error


def _split_records(stream: io.BufferedReader) -> Iterator[tuple[bytes, bytes]]:
    """Parse a WARC stream and yield ``(head, payload)`` for each record."""
    while version := stream.readline(32):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its WARC version")
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError("a record states no length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise ValueError("a record does not have its stated length")
        http_end = (
            block.find(_HEADER_TERMINATOR)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else -1
        )
        payload_offset = http_end + len(_HEADER_TERMINATOR) if http_end >= 0 else 0
        yield header + block[:payload_offset], block[payload_offset:]
