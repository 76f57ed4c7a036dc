"""Store a tokenized corpus in flat binary files with constant-time lookup by document ID.

    shards/*.u16, *.u32   raw little-endian token IDs, concatenated in ascending document ID order
    index/*.mph           the index, partitioned by ``fingerprint mod number of partitions``
    shard_list/           Parquet manifest: each shard's file and global token offset
    part_list/            Parquet manifest: each index partition's file; written last as the commit

A key's fingerprint is its xxHash64, which is collision-free for 64-bit keys. An index partition
contains the size of its minimal perfect hash function, the serialized function, and one
``INDEX_ENTRY_DTYPE`` record per key in slot order.

Each task attempt writes uniquely named files, and the manifests reference only attempts that Spark
committed, so failed or retried tasks cannot corrupt the store.
"""

import io
import math
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from foliomill.llm.batches import MAX_SLICE_BYTES, map_slices, iter_batch_slices
from foliomill.llm.perfect_hash import PerfectHash
from foliomill.llm.tables import select_unique_texts
from foliomill.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from foliomill.operators.partitioning import partition_by, estimate_task_count
from foliomill.workspace import list_paths, materialize, qualify_path, scratch_scope

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
KEYS_PER_PARTITION = 1 << 18

_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_HEADER_BYTES = 8
_STORAGE_DTYPES = {"u16": np.dtype("<u2"), "u32": TOKEN_ID_DTYPE}
# The seed used by Spark's xxhash64 function.
_SPARK_HASH_SEED = 42


def write_token_store(
    docs_df: DataFrame, encoder: TextEncoder, folder: str
) -> "TokenStore":
    """Tokenize the documents into a new store in ``folder``, which must be empty or not exist.

    Each task writes one range of document IDs as one shard. A null or empty text is stored as just
    the end-of-text token. Document IDs are handled as described in the package docstring. Empty
    input produces a valid, empty store.
    """
    spark = docs_df.sparkSession
    folder = qualify_path(spark, folder)
    if list_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    texts_df = select_unique_texts(docs_df)
    sorted_df = texts_df.repartitionByRange(
        estimate_task_count(texts_df), "doc_id"
    ).sortWithinPartitions("doc_id")
    with scratch_scope(spark):
        write_shard = partial(_write_shard, encoder, folder)
        locations_df = materialize(
            sorted_df.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")
        )
        shard_stats = (
            locations_df.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        manifest_rows, token_offset = [], 0
        for shard, file, n_tokens, _ in sorted(shard_stats):
            manifest_rows.append((shard, file, token_offset))
            token_offset += n_tokens
        shard_manifest_df = spark.createDataFrame(
            manifest_rows, "shard int, file string, first_id long"
        )
        shard_manifest_df.coalesce(1).write.parquet(f"{folder}/shard_list")

        n_docs = sum(n for *_, n in shard_stats)
        n_partitions = max(
            estimate_task_count(locations_df), math.ceil(n_docs / KEYS_PER_PARTITION)
        )

        def write_partition(entries: pa.Table) -> pa.Table:
            return _write_index_partition(folder, entries)

        grouped_entries = _with_index_partition(
            locations_df.drop("file"), n_partitions
        ).groupBy("part")
        index_manifest_df = grouped_entries.applyInArrow(
            write_partition, "part long, file string"
        )
        index_manifest_df.withColumn("n_parts", F.lit(n_partitions)).write.parquet(
            f"{folder}/part_list"
        )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a store created by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = qualify_path(spark, folder)
        self.shards = spark.read.parquet(f"{folder}/shard_list")
        index_manifest_df = spark.read.parquet(f"{folder}/part_list")
        self._n_parts = index_manifest_df.agg(F.max("n_parts")).first()[0] or 1
        self._parts = index_manifest_df.select("part", "file")
        self._open_parts: dict[str, _IndexPartition] = {}

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Fetch each distinct ``doc_id`` in ``keys_df``, skipping those not in the store.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.
        """
        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        lookups_df = _with_index_partition(doc_ids_df, self._n_parts).join(
            self._parts, "part"
        )
        lookups_df = partition_by(lookups_df, "part").sortWithinPartitions("part")
        lookup_fn = partial(_lookup_locations, self._folder)
        locations_df = map_slices(
            lookups_df.select("file", "doc_id", "fingerprint"),
            lookup_fn,
            _LOCATION_SCHEMA,
        )
        requests_df = (
            locations_df.repartition(max(1, self.shards.count()), "shard")
            .join(self.shards, "shard")
            .sortWithinPartitions("shard", "offset")
            .select(
                "file",
                "offset",
                "doc_id",
                F.col("first_id") + F.col("offset"),
                "n_tokens",
            )
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return requests_df.mapInArrow(partial(_read_documents, self._folder), schema)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if it is not in the store.

        Once its index partition is cached, a lookup takes two reads and no Spark job.
        """
        digest = xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        fingerprint = int.from_bytes(digest, signed=True)
        index_files, shard_files = self._files
        if not (file := index_files.get(fingerprint % self._n_parts)):
            return None
        if file not in self._open_parts:
            self._open_parts[file] = _IndexPartition(f"{self._folder}/{file}")
        _, entries = self._open_parts[file].find(np.array([fingerprint]))
        for _, shard, offset, n_tokens in entries.tolist():
            with _open_input(f"{self._folder}/{shard_files[shard]}") as source:
                return _read_token_ids(source, shard_files[shard], offset, n_tokens)
        return None

    @cached_property
    def _files(self) -> tuple[dict, dict]:
        return dict(self._parts.collect()), dict(
            self.shards.select("shard", "file").collect()
        )


class _IndexPartition:
    def __init__(self, uri: str):
        self._location = uri
        with _open_input(uri) as source:
            size = int.from_bytes(source.read(_HEADER_BYTES), "little")
            self._slot_of = PerfectHash(source.read(size))
        self._entries_at = _HEADER_BYTES + size

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the fingerprints found in the index, and their entries."""
        slots = self._slot_of(fingerprints)
        candidates = np.flatnonzero(slots >= 0)
        if not len(candidates):
            return candidates, np.empty(0, INDEX_ENTRY_DTYPE)
        start = int(slots[candidates].min())
        end = int(slots.max()) + 1
        with _open_input(self._location) as source:
            source.seek(self._entries_at + start * INDEX_ENTRY_DTYPE.itemsize)
            block = np.frombuffer(
                source.read((end - start) * INDEX_ENTRY_DTYPE.itemsize),
                INDEX_ENTRY_DTYPE,
            )
        entries = block[slots[candidates] - start]
        is_match = entries["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], entries[is_match]


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    hashed_df = df.withColumn("fingerprint", F.xxhash64("doc_id"))
    return hashed_df.withColumn("part", F.pmod("fingerprint", F.lit(n_partitions)))


def _write_shard(
    encoder: TextEncoder, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    suffix = "u16" if encoder.max_id < 2**16 else "u32"
    file = f"shards/{task_context.partitionId():08}-{task_context.taskAttemptId()}.{suffix}"
    n_written = 0
    with _open_output(f"{folder}/{file}") as sink:
        for doc_ids, texts in (
            columns for batch in batches for columns in iter_batch_slices(batch)
        ):
            encoded = encoder(texts)
            sink.write(
                np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE).astype(
                    _STORAGE_DTYPES[suffix]
                )
            )
            token_counts = np.array(list(map(len, encoded))) // TOKEN_ID_DTYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": np.full(
                        len(token_counts), task_context.partitionId(), np.int32
                    ),
                    "offset": n_written + token_counts.cumsum() - token_counts,
                    "n_tokens": token_counts,
                    "file": pa.repeat(file, len(token_counts)),
                }
            )
            n_written += token_counts.sum()


def _write_index_partition(folder: str, table: pa.Table) -> pa.Table:
    partition_id = table["part"][0].as_py()
    file = f"index/{partition_id:08}-{TaskContext.get().taskAttemptId()}.mph"
    fingerprints = table["fingerprint"].to_numpy()
    perfect_hash = PerfectHash.build(fingerprints)
    entries = np.empty(len(table), INDEX_ENTRY_DTYPE)
    slots = perfect_hash(fingerprints)
    for field in INDEX_ENTRY_DTYPE.names:
        entries[field][slots] = table[field].to_numpy()
    with _open_output(f"{folder}/{file}") as sink:
        sink.write(len(perfect_hash.data).to_bytes(_HEADER_BYTES, "little"))
        sink.write(perfect_hash.data + entries.tobytes())
    return pa.table({"part": [partition_id], "file": [file]})


def _lookup_locations(
    folder: str, files: list, doc_ids: list, fingerprints: list
) -> list:
    files, doc_ids, fingerprints = map(np.array, (files, doc_ids, fingerprints))
    results = []
    for file in np.unique(files):
        row_indices = np.flatnonzero(files == file)
        matches, entries = _IndexPartition(f"{folder}/{file}").find(
            fingerprints[row_indices]
        )
        token_counts = entries["n_tokens"].astype(np.int64)
        results.append(
            (
                doc_ids[row_indices[matches]],
                entries["shard"],
                entries["offset"],
                token_counts,
            )
        )
    return list(map(np.concatenate, zip(*results)))


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*rows)), names=["doc_id", "start", "n_tokens", "ids"]
        )

    requests = (
        row
        for batch in batches
        for columns in iter_batch_slices(batch)
        for row in zip(*columns)
    )
    buffered_rows, n_bytes = [], 0
    for file, file_requests in groupby(requests, itemgetter(0)):
        with _open_input(f"{folder}/{file}") as source:
            for _, offset, doc_id, start, n_tokens in file_requests:
                ids = _read_token_ids(source, file, offset, n_tokens).tobytes()
                buffered_rows.append((doc_id, start, n_tokens, ids))
                n_bytes += len(ids)
                if n_bytes >= MAX_SLICE_BYTES:
                    yield to_record_batch(buffered_rows)
                    buffered_rows, n_bytes = [], 0
    if buffered_rows:
        yield to_record_batch(buffered_rows)


def _read_token_ids(
    source: io.BufferedReader, file: str, offset: int, n_tokens: int
) -> np.ndarray:
    dtype = _STORAGE_DTYPES[file.rpartition(".")[2]]
    source.seek(offset * dtype.itemsize)
    return np.frombuffer(
        source.read(n_tokens * dtype.itemsize), dtype, n_tokens
    ).astype(TOKEN_ID_DTYPE)


def _open_input(uri: str) -> io.BufferedReader:
    """Open a buffered reader, which coalesces reads of adjacent documents into one request."""
    file_system, path = _resolve(uri)
    return io.BufferedReader(file_system.open_input_file(path), 1 << 18)


def _open_output(uri: str) -> pa.NativeFile:
    file_system, path = _resolve(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
