"""Index-based row lookups on a wide Parquet table, such as a table of PDF files.

A narrow index maps each key to its *row address*: a file ID and a row number within that file. Keys
are joined to the index, never to the wide rows. The addresses then prune the scan to the files that
contain a requested row, and bitmaps select those rows. For files with only a few requested rows,
the keys are pushed down to the Parquet reader instead, which skips non-matching row groups and
pages. This avoids shuffling wide rows, and a small request reads only a small part of the table.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foliomill.operators import joins
from foliomill.operators.partitioning import is_small, partition_by
from foliomill.sources import keyed
from foliomill.workspace import (
    get_input_size_bytes,
    is_plain_scan,
    materialize,
    create_scratch_folder,
)

ROW_ADDRESS_SCHEMA = "file_id bigint, row_no bigint"
# A sparse request is split into about this many scans, each of up to ``keyed.FEW_KEYS`` keys.
MAX_KEYED_SCANS = 16
# Spark's bitmaps hold 2^15 bits.
_BITMAP_BITS = 15
_BYTES_PER_ENTRY = 96


class AddressableRows:
    """A plain Parquet scan that supports fetching rows by row address.

    Files are identified by ``file_path``. If file names are unique, use ``file_name`` to get
    addresses that remain valid when the table is moved.
    """

    def __init__(self, table: DataFrame, key: str, files_by: str = "file_path"):
        self.table = table
        self.key = key
        self._file_id = f"xxhash64(_metadata.{files_by})"

    def places(self, *columns: str) -> DataFrame:
        """Return the key, the given ``columns`` and the address of every row."""
        address_cols = F.expr(self._file_id).alias("file_id"), F.col(
            "_metadata.row_index"
        ).alias("row_no")
        return self.table.select(self.key, *columns, *address_cols)

    def at(self, addresses: DataFrame) -> DataFrame:
        """Fetch exactly the rows at ``addresses``, a subset of :meth:`places`, without duplicates.

        Bitmaps for about 500 million rows fit in one broadcast. Beyond that, files are read in
        multiple passes. All but the last are materialized, so only one broadcast is held at a time.
        """
        addresses = materialize(addresses.select(self.key, "file_id", "row_no"))
        agg_exprs = F.max("row_no").alias("last_row"), F.count("*").alias("n_wanted")
        # Safe to collect: one row per file, and Spark already keeps the file list in memory.
        files = addresses.groupBy("file_id").agg(*agg_exprs).collect()
        if not files:
            return self.table.limit(0)
        is_small_request = (
            sum(file.n_wanted for file in files) <= MAX_KEYED_SCANS * keyed.FEW_KEYS
        )
        max_pushdown_keys = keyed.FEW_KEYS if is_small_request else 0
        sparse_files = [file for file in files if file.n_wanted <= max_pushdown_keys]
        dense_files = [file for file in files if file.n_wanted > max_pushdown_keys]
        bitmap_scans = [
            self._pick(addresses, ids)
            for ids in _bin_pack_files(
                dense_files, _estimate_bitmap_bytes, joins.BROADCAST_BYTES
            )
        ]
        scans = [
            *self._seek(addresses, sparse_files),
            *map(materialize, bitmap_scans[:-1]),
            *bitmap_scans[-1:],
        ]
        result_df = reduce(DataFrame.union, scans)
        return (
            partition_by(result_df, self.key)
            if _is_one_small_file(self.table)
            else result_df
        )

    def _seek(self, addresses: DataFrame, files: Sequence[Row]) -> Iterator[DataFrame]:
        """Yield scans over disjoint sets of files, each pushing a few keys down to Parquet.

        Each key also causes a row group read in every other file of its scan, so the files are
        spread across all available scans.
        """
        if not files:
            return
        address_rows = addresses.filter(
            _is_in("file_id", [file.file_id for file in files])
        ).collect()
        address_expr = f"concat({self._file_id}, ':', _metadata.row_index)"
        for file_ids in _bin_pack_files(
            files, lambda file: file.n_wanted, -(-len(address_rows) // MAX_KEYED_SCANS)
        ):
            file_id_set = set(file_ids)
            scan_addresses = [row for row in address_rows if row.file_id in file_id_set]
            address_literals = ", ".join(
                f"'{row.file_id}:{row.row_no}'" for row in scan_addresses
            )
            yield self.table.filter(
                _is_in(self._file_id, file_ids)
                & F.col(self.key).isin([key for key, *_ in scan_addresses])
                & F.expr(f"{address_expr} IN ({address_literals})")
            )

    def _pick(self, addresses: DataFrame, file_ids: Sequence[int]) -> DataFrame:
        block, bit = _block_and_bit(F.col("row_no"))
        bitmap = F.substring(
            F.bitmap_construct_agg(bit), 1, F.shiftright(F.max(bit), 3) + 1
        )
        bitmaps_df = (
            addresses.filter(_is_in("file_id", file_ids))
            .groupBy(F.col("file_id").alias("_file_id"), block.alias("_block"))
            .agg(bitmap.alias("_bitmap"))
        )
        block, bit = _block_and_bit(F.col("_metadata.row_index"))
        byte = F.conv(
            F.hex(F.substring("_bitmap", F.shiftright(bit, 3) + 1, 1)), 16, 10
        )
        join_condition = (
            (F.expr(self._file_id) == F.col("_file_id"))
            & (block == F.col("_block"))
            & (F.getbit(byte.cast("int"), bit % 8) == 1)
        )
        pruned_df = self.table.filter(_is_in(self._file_id, file_ids))
        return pruned_df.join(F.broadcast(bitmaps_df), join_condition, "left_semi")


class IndexedTable:
    """A wide ``table`` with a unique ``key``, indexed lazily on the first fetch.

    By default the index lasts for the lifetime of the application. Set ``index_folder`` to persist
    it for later applications, which reuse it until the table's files change.
    """

    def __init__(self, table: DataFrame, key: str, index_folder: str | None = None):
        self._rows = AddressableRows(table, key)
        self._index_folder = index_folder

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in ``keys``, without duplicates.

        Falls back to a semi join for a single small file, which has nothing to prune, and for a
        derived table, which has no row addresses.
        """
        table, key = self._rows.table, self._rows.key
        if not _is_one_small_file(table):
            if self._has_places():
                return self._rows.at(self._index.lookup(keys))
            table = joins.prefilter_by_keys(table, keys, key)
        return partition_by(
            table.join(keys.select(key).distinct(), key, "left_semi"), key
        )

    def _has_places(self) -> bool:
        try:
            return is_plain_scan(self._rows.table) and bool(self._rows.places().columns)
        except AnalysisException:
            return False

    @cached_property
    def _index(self) -> keyed.KeyedTable:
        table, key = self._rows.table, self._rows.key
        spark = table.sparkSession
        fingerprint = "\n".join(
            [*sorted(table.inputFiles()), str(get_input_size_bytes(table))]
        )
        version = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        folder = f"{self._index_folder or create_scratch_folder(spark)}/{version}"
        schema = (
            f"{key} {table.schema[key].dataType.simpleString()}, {ROW_ADDRESS_SCHEMA}"
        )
        index = keyed.KeyedTable(spark, folder, schema, key)
        if not index.loads():
            index.upsert(self._rows.places().dropna())
        return index


def _is_one_small_file(table: DataFrame) -> bool:
    return is_small(table) and len(table.inputFiles()) == 1


def _block_and_bit(row_no: Column) -> tuple[Column, Column]:
    return F.shiftright(row_no, _BITMAP_BITS), (row_no % (1 << _BITMAP_BITS)).cast(
        "int"
    )


def _is_in(expression: str, values: Sequence[int]) -> Column:
    return F.expr(f"{expression} IN ({', '.join(f'{value}L' for value in values)})")


def _estimate_bitmap_bytes(file: Row) -> int:
    """Return an upper bound on the broadcast size of a file's bitmaps."""
    return file.last_row // 8 + _BYTES_PER_ENTRY * (1 + (file.last_row >> _BITMAP_BITS))


def _bin_pack_files(
    files: Sequence[Row], size_fn: Callable[[Row], int], capacity: int
) -> Iterator[list[int]]:
    """Yield groups of file IDs that fit in ``capacity``. An oversized file gets its own group."""
    group, group_size = [], 0
    for file in files:
        if group and group_size + size_fn(file) > capacity:
            yield group
            group, group_size = [], 0
        group.append(file.file_id)
        group_size += size_fn(file)
    if group:
        yield group
