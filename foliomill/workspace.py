"""Utilities for the shared folder that holds intermediate tables and default outputs.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss, and downstream steps benefit from column pruning.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Small row groups bound writer memory and let downstream steps split a file across tasks.
_SCRATCH_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's default size estimate for a source without statistics, such as a database table.
_UNKNOWN_SIZE = 2**63 - 1

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="foliomill-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/foliomill/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, prefix: str
) -> str:
    """Return ``output_folder`` if set, otherwise log and return a generated path."""
    if output_folder:
        return output_folder
    folder = new_folder_path(spark, prefix)
    log.info("no output was named, so writing to %s", folder)
    return folder


def next_versioned_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if it is empty, else ``folder-2`` and so on, to avoid overwriting data."""
    candidates = chain(
        [folder], (f"{folder.rstrip('/')}-{version}" for version in count(2))
    )
    output_folder = next(
        path for path in candidates if not list_paths(spark, path, "*")
    )
    if output_folder != folder:
        log.warning(
            "%s holds an earlier result, so writing to %s", folder, output_folder
        )
    return output_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage.

    The copy lasts until the enclosing :func:`scratch_scope` or the application ends. Also enables
    shuffle file cleanup after each subsequent query, unless the session already configures it.
    """
    return _write_to_scratch(rows, _scoped_tables.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that :func:`materialize` created inside the block.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    scratch_folders: list[str] = []
    materialize_in_parent = partial(_write_to_scratch, scope=_scoped_tables.get())
    token = _scoped_tables.set(scratch_folders)
    try:
        yield materialize_in_parent
    finally:
        _scoped_tables.reset(token)
        for folder in scratch_folders:
            file_system, path = _get_filesystem_and_path(spark, folder)
            file_system.delete(path, True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = new_folder_path(spark, "scratch")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _write_to_scratch(rows: DataFrame, scope: list[str] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = new_folder_path(spark, "scratch")
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(folder)
    if scope is None:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.deleteOnExit(path)
    else:
        scope.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def sql_literal(location: str) -> str:
    """Quote a path for Spark SQL clauses that cannot be parameterized, such as ``LOCATION``."""
    return "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file under ``folder`` that matches a glob ``pattern``."""
    return {
        status.getPath().toString(): status.getLen()
        for status in _glob(spark, folder, pattern)
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file without running a Spark job. The file must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file without running a Spark job."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a single table scan with only projections and filters."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def get_input_size_bytes(rows: DataFrame) -> int | None:
    """Return the total input file size of ``rows`` from plan statistics, or None if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = [
        int(s.stats().sizeInBytes())
        for s in sources
        if s.nodeName() == "LogicalRelation"
    ]
    return sum(sizes) if sizes and max(sizes) < _UNKNOWN_SIZE else None


def is_input_within_size(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the input size of ``rows`` is known and at most ``max_bytes``."""
    size = get_input_size_bytes(rows)
    return size is not None and size <= max_bytes


def _glob(spark: SparkSession, folder: str, pattern: str) -> list:
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    file_system, path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or []


def _get_filesystem_and_path(spark: SparkSession, location) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
