"""Distributed, paginated listing of a folder tree.

Work is divided into *splits*: a folder, or a key range in an object store. Each task streams the
paths in its splits to Spark page by page. Any subfolders it finds, and the remainder of a long key
range, become the splits of the next job. This avoids holding a folder's full listing in memory.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomill.operators.partitioning import partition_by
from foliomill.sources.batches import BATCH_ROWS
from foliomill.workspace import materialize, qualify_path

_ENTRY_SCHEMA = "path string, is_file boolean, until string"
# Split points for long key ranges. The next character in a name is usually a digit or a letter.
_SPLIT_CHARACTERS = "0123456789AEIMQUacegikmoqsuwy"
_SPLIT_POSITIONS = 3
_SURROGATE_START = 0xD800


class ListingEntry(NamedTuple):
    """A file or a pending split: the folder ``path``, or the key range (``path``, ``until``]."""

    path: str
    is_file: bool
    until: str | None = None


class Lister(Protocol):
    """Paginated listing for one storage backend."""

    def __call__(
        self, root: str, stretches: Iterator[ListingEntry]
    ) -> Iterator[ListingEntry]:
        """Yield the files in one task's splits, and any splits that remain to be listed."""


def open_folder(root: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at ``root``, a folder path that includes its URI scheme."""
    scheme, _, path = root.partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    file_system, base_path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(base_path, file_system)


def list_folders(
    root: str, stretches: Iterator[ListingEntry]
) -> Iterator[ListingEntry]:
    """List folders non-recursively. Local and mounted folders are streamed, regardless of size.

    On other file systems, Arrow loads each folder's full listing at once. On HDFS this is bounded
    by the directory item limit. For a large flat folder in an object store, use
    :class:`KeyRangeLister`.
    """
    root_fs = open_folder(root)
    for folder, *_ in stretches:
        if root_fs.base_fs.type_name == "local":
            with os.scandir(os.path.join(root_fs.base_path, folder)) as children:
                yield from (
                    ListingEntry(os.path.join(folder, c.name), not c.is_dir())
                    for c in children
                )
        else:
            children = root_fs.get_file_info(fs.FileSelector(folder))
            yield from (
                ListingEntry(c.path, c.type != fs.FileType.Directory) for c in children
            )


@dataclass(frozen=True)
class KeyRangeLister:
    """Lists an S3-compatible store by key range, so that one flat folder is listed in parallel.

    ``connect`` returns a client with ``list_objects_v2``, e.g. ``lambda: boto3.client("s3")``.
    Each task reads up to ``pages_per_range`` pages of a range, then splits the remainder.
    """

    connect: Callable[[], Any]
    pages_per_range: int = 20

    def __call__(
        self, root: str, stretches: Iterator[ListingEntry]
    ) -> Iterator[ListingEntry]:
        bucket, _, prefix = f"{root.partition('://')[2].rstrip('/')}/".partition("/")
        client = self.connect()
        for start_after, _, end_key in stretches:
            yield from self._list_range(client, bucket, prefix, start_after, end_key)

    def _list_range(
        self,
        client: Any,
        bucket: str,
        prefix: str,
        start_after: str,
        end_key: str | None,
    ) -> Iterator[ListingEntry]:
        pagination_args = {"StartAfter": prefix + start_after}
        first_key = None
        n_pages = 0
        while n_pages < self.pages_per_range or first_key is None:
            page = client.list_objects_v2(
                Bucket=bucket, Prefix=prefix, **pagination_args
            )
            for obj in page.get("Contents", ()):
                last_key = obj["Key"].removeprefix(prefix)
                if end_key is not None and last_key > end_key:
                    return
                first_key = first_key or last_key
                if not last_key.endswith("/"):
                    yield ListingEntry(last_key, True)
            if not page["IsTruncated"]:
                return
            pagination_args = {"ContinuationToken": page["NextContinuationToken"]}
            n_pages = n_pages + 1
        bounds = [last_key, *_compute_split_keys(first_key, last_key, end_key), end_key]
        yield from (ListingEntry(start, False, end) for start, end in pairwise(bounds))


def _compute_split_keys(
    first_key: str, last_key: str, end_key: str | None
) -> list[str]:
    """Return split points between ``last_key`` and ``end_key``, based on the range just listed.

    Splitting at the first position where ``first_key`` and ``last_key`` differ gives ranges about
    as large as that range, and each earlier position gives larger ones. Exponentially increasing
    code point offsets cover names in non-Latin scripts.
    """
    diff_pos = min(len(os.path.commonprefix([first_key, last_key])), len(last_key) - 1)
    positions = range(max(diff_pos + 1 - _SPLIT_POSITIONS, 0), diff_pos + 1)
    split_keys = set()
    for pos in positions:
        code_points = (ord(last_key[pos]) + (1 << exponent) for exponent in range(15))
        characters = [
            *_SPLIT_CHARACTERS,
            *(chr(code) for code in code_points if code < _SURROGATE_START),
        ]
        split_keys.update(last_key[:pos] + character for character in characters)
    return sorted(
        key
        for key in split_keys
        if key > last_key and (end_key is None or key < end_key)
    )


def list_files(
    spark: SparkSession, root: str, lister: Lister = list_folders
) -> DataFrame:
    """List ``root`` recursively, returning one row per file with its relative ``path``."""
    root = root if "://" in root else qualify_path(spark, root)
    entry_type = pa.struct(to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA)))

    def list_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (ListingEntry(**row) for batch in batches for row in batch.to_pylist())
        for page in batched(lister(root, splits), BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(page, entry_type))

    root_split = pa.array([ListingEntry("", False)], entry_type)
    pending_df = spark.createDataFrame(pa.Table.from_struct_array(root_split))
    listings = []
    while not listings or not pending_df.isEmpty():
        listing_df = partition_by(pending_df, "path").mapInArrow(
            list_splits, _ENTRY_SCHEMA
        )
        listings.append(materialize(listing_df))
        pending_df = listings[-1].where(~F.col("is_file"))
    return reduce(DataFrame.union, listings).where("is_file").select("path")
