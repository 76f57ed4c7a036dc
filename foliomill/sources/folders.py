"""Read and write a directory tree with one file per row.

Spark's ``binaryFile`` source holds the entire file list on the driver, and silently skips empty
files and names that start with ``_`` or ``.``. This module lists files on the executors and
returns a row for every file.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from foliomill.operators.partitioning import partition_by
from foliomill.sources.batches import iter_content_batches
from foliomill.sources.listing import Lister, list_files, list_folders, open_folder
from foliomill.workspace import make_folder, materialize, qualify_path


def read_files(
    spark: SparkSession, root: str, suffix: str = ".pdf", lister: Lister = list_folders
) -> DataFrame:
    """Read ``path`` and ``content`` of files under ``root`` ending in ``suffix``, ignoring case."""
    listing = list_files(spark, root, lister)
    return with_content(listing.filter(F.lower("path").endswith(suffix.lower())), root)


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column from each ``path`` under ``root``; null if it cannot be opened."""
    root = qualify_path(files.sparkSession, root)
    schema = StructType([*files.schema, StructField("content", BinaryType())])

    def read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(root)
        rows = (row for batch in batches for row in batch.to_pylist())
        return iter_content_batches(
            ((*row.values(), read_file(filesystem, row["path"])) for row in rows),
            schema,
        )

    return partition_by(files, "path").mapInArrow(read_partition, schema)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to its unique ``path`` under ``root`` and return the other columns.

    Each file is written to a temporary path specific to the task attempt and then renamed, so a
    failed or duplicate attempt never leaves a partial file at the final path.
    """
    root = qualify_path(files.sparkSession, root)
    make_folder(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(root)
        attempt_id = TaskContext.get().taskAttemptId()
        created_folders = {""}
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if (folder := path.rpartition("/")[0]) not in created_folders:
                    filesystem.create_dir(folder)
                    created_folders.add(folder)
                temp_path = f"{path}.{attempt_id}.part"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_py() or b"")
                filesystem.move(temp_path, path)
            yield batch.drop_columns("content")

    return materialize(files.mapInArrow(write_partition, files.drop("content").schema))
