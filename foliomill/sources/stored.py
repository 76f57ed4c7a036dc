"""Append-only Parquet tables that stay readable when a load is interrupted.

Each load writes a new folder, ``load=<number>/attempt=<number>``, and is committed only once Spark
writes its ``_SUCCESS`` marker. Files are never modified, renamed or deleted, so the same guarantees
hold on object stores. A table supports one writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.joins import prefilter_by_keys, prune_partitions
from foliomill.sources.generations import MARKED
from foliomill.sources.result_files import read_record_folders, write_record_folder
from foliomill.workspace import list_paths

_SUCCESS_MARKER = re.compile(r"(.*/load=(\d+)/attempt=[^/]+)/_SUCCESS")


def add_missing(
    df: DataFrame, folder: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows whose ``key`` is not yet in a plain Parquet table, and return the full table.

    Keys are only looked up in the matching partitions, so the key must determine ``partition_by``.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if list_paths(df.sparkSession, folder, "*"):
        existing_df = reader.parquet(folder)
        for column in partition_by:
            existing_df = prune_partitions(existing_df, df, column)
        df = df.join(existing_df, list(key), "left_anti").select(df.columns)
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return reader.parquet(folder)


class LoadFolders:
    """Base class for tables stored as numbered loads under ``folder`` with a common ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._empty = spark.createDataFrame([], schema).limit(0)

    def loads(self, *load_ids: int) -> dict[int, str]:
        """Map each committed load, or only ``load_ids``, to its first committed attempt folder."""
        attempt_globs = ",".join(
            f"load={load_id}/attempt=*" for load_id in load_ids or "*"
        )
        markers = list_paths(self.spark, self.folder, f"{{{attempt_globs}}}/_SUCCESS")
        folders = {
            int(match[2]): match[1]
            for match in map(_SUCCESS_MARKER.fullmatch, reversed(markers))
        }
        return dict(sorted(folders.items()))

    def read_load(self, load_id: int) -> DataFrame:
        """Read a single load without listing or scanning the others."""
        return self._read(list(self.loads(load_id).values())).drop("load")

    def last_load(self) -> DataFrame:
        """Read the committed load with the highest ID."""
        return self._read(list(self.loads().values())[-1:]).drop("load")

    def _write(self, df: DataFrame, load_id: int | None) -> None:
        self._save(self._conform(df), self._new_attempt(load_id))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self._empty.columns).to(self._empty.schema)

    def _new_attempt(self, load_id: int | None) -> str:
        if load_id is None:
            load_id = max(self.loads(), default=-1) + 1
        attempt = len(list_paths(self.spark, self.folder, f"load={load_id}/attempt=*"))
        return f"{self.folder}/load={load_id}/attempt={attempt:04d}"

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.options(**MARKED).parquet(folder)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        empty_df = self._empty.withColumn("load", F.lit(None).cast("long"))
        if not folders:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.folder)
        return reader.parquet(*folders).select(empty_df.columns)


class AppendTable(LoadFolders):
    """An append-only table with exactly-once semantics per load ID."""

    def append(self, df: DataFrame, load_id: int | None = None) -> None:
        """Append a load. Repeating a committed ``load_id`` does not change the table's rows."""
        self._write(df, load_id)

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self._read(list(self.loads().values())).drop("load")


class ResultFileTable(AppendTable):
    """An :class:`AppendTable` that stores scrape records as result files."""

    def _save(self, df: DataFrame, folder: str) -> None:
        write_record_folder(df, folder)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_record_folders(self.spark, folders) if folders else self._empty


class RangePartitionedTable(LoadFolders):
    """A table for lookups by an integer ``key``. Load IDs must be consecutive, starting at 0.

    Key ranges are hashed into ``SHELVES`` partitions, and a fetch prunes to those of its keys.
    Compaction is tiered: every ``fan_in``-th load merges the preceding ones, every ``fan_in``-th
    merged load does the same, and so on. Read and write amplification are therefore logarithmic in
    the number of loads, and the loads to read can be computed without listing the others.
    """

    SHELVES = 1024
    RANGE_BITS = 10

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str, fan_in: int = 8
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(spark, folder, f"{schema}, shelf int")
        self.key = key
        self.fan_in = fan_in

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append a load. Repeating a committed ``load_id`` is a no-op."""
        if self.loads(load_id):
            return
        previous_df = self._read(
            self._holding(load_id + 1 - self._span(load_id), load_id - 1)
        )
        merged_df = df.withColumn("shelf", self._shelf()).unionByName(
            previous_df.drop("load")
        )
        self._write(merged_df, load_id)

    def fetch(self, keys_df: DataFrame, load_id: int) -> DataFrame:
        """Return the rows matching ``keys_df`` as of ``load_id``.

        The result may include a few false-positive keys, each with all of its rows.
        """
        partitions = [
            partition
            for (partition,) in keys_df.select(self._shelf()).distinct().collect()
        ]
        pruned_df = self._read(self._holding(0, load_id)).filter(
            F.col("shelf").isin(partitions)
        )
        return prefilter_by_keys(pruned_df.drop("shelf", "load"), keys_df, self.key)

    def obsolete_folders(self) -> list[str]:
        """Return the load folders superseded by compaction, for a retention job to delete."""
        loads = self.loads()
        active_folders = set(self._holding(0, max(loads, default=-1)))
        return [folder for folder in loads.values() if folder not in active_folders]

    def _shelf(self) -> Column:
        return F.pmod(
            F.hash(F.shiftright(self.key, self.RANGE_BITS).cast("long")), self.SHELVES
        )

    def _span(self, load_id: int) -> int:
        """Return the number of loads compacted into ``load_id``, including itself."""
        span = 1
        while (load_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _holding(self, first: int, last: int) -> list[str]:
        """Return the folders that cover loads ``first`` through ``last`` without overlap."""
        load_ids = []
        while last >= first:
            load_ids.append(last)
            last -= self._span(last)
        folders = self.loads(*load_ids) if load_ids else {}
        if missing := sorted({*load_ids} - {*folders}):
            raise FileNotFoundError(f"{self.folder} lacks the loads {missing}")
        return list(folders.values())

    def _save(self, df: DataFrame, folder: str) -> None:
        sorted_df = df.hint("rebalance", "shelf").sortWithinPartitions(
            "shelf", self.key
        )
        sorted_df.write.options(**MARKED).partitionBy("shelf").parquet(folder)
