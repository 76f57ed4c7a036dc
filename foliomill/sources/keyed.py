"""A keyed table whose upsert cost scales with the size of the change, not the size of the table.

Keys are hashed into buckets. Each load appends one sorted *run* to every bucket it changes, and the
latest run containing a key takes precedence. Each load also compacts similarly sized runs in a few
of those buckets (size-tiered compaction). Runs per bucket and write amplification therefore both
grow logarithmically with the load history, and no load rewrites the whole table.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.columns import long_array_literal
from foliomill.operators.joins import prefilter_by_keys
from foliomill.operators.ordering import top_k_per_group, latest_per_key
from foliomill.sources.generations import MARKED
from foliomill.sources.stored import LoadFolders
from foliomill.workspace import (
    get_file_sizes,
    get_input_size_bytes,
    materialize,
    read_text_file,
    scratch_scope,
    write_text_file,
)

MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 14
BUCKET_BYTES = 256 << 20
# Maximum number of keys pushed down to the Parquet reader, which then skips non-matching pages.
FEW_KEYS = 256
# Manifest in each load's folder, listing the earlier runs that are still live in each bucket.
_PREVIOUS_RUNS_FILE = "_earlier_runs.json"


class Run(NamedTuple):
    """The files written by one load to one bucket. ``folder`` is relative to the table root."""

    load: int
    folder: str
    n_bytes: int


class KeyedTable(LoadFolders):
    """A table with one row per non-null ``key``, maintained by upserts.

    The row with the greatest ``newest_by`` values is kept, regardless of load order. Without
    ``newest_by``, each load must have unique keys and its rows overwrite the stored ones. For a
    composite key, the first column is used for bucketing and lookups.

    Compaction triggers once ``fan_in`` similarly sized runs have accumulated, but each load
    compacts at most one in every ``fan_in`` buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str | Sequence[str],
        newest_by: Sequence[str] = (),
        fan_in: int = 4,
    ):
        if not 2 <= fan_in <= MIN_BUCKETS:
            raise ValueError(f"fan_in must be between 2 and {MIN_BUCKETS}")
        super().__init__(spark, folder, schema)
        self.key = [key] if isinstance(key, str) else list(key)
        self.newest_by = newest_by
        self.fan_in = fan_in

    def upsert(self, df: DataFrame, load_no: int | None = None) -> None:
        """Insert rows with new keys and update the stored rows that ``df`` supersedes.

        Load numbers must increase. Replaying a committed load number leaves the table unchanged.
        """
        if load_no is not None and self.loads(load_no):
            # A streaming query only commits its state if the replayed batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        updates_df = self._conform(df)
        if self.newest_by:
            updates_df = latest_per_key(updates_df, self.key, self.newest_by)
        buckets, runs_to_compact = self._buckets(before=load_no), {}
        with scratch_scope(self.spark):
            if any(buckets):
                updates_df = materialize(updates_df)
            buckets = _split_oversized_buckets(
                buckets, get_input_size_bytes(updates_df) or 0
            )
            if any(buckets):
                affected_buckets = self._runs_for(updates_df, buckets)
                if self.newest_by:
                    updates_df = self._newer_than_stored(updates_df, affected_buckets)
                runs_to_compact = _select_runs_to_compact(
                    affected_buckets, self.fan_in, len(buckets) // self.fan_in
                )
            if runs_to_compact:
                updates_df = self._overlay(
                    self._merge(runs_to_compact, len(buckets)), updates_df
                )
            retained_runs = [
                runs[: len(runs) - len(runs_to_compact.get(bucket_no, ()))]
                for bucket_no, runs in enumerate(buckets)
            ]
            self._commit(updates_df, retained_runs, self._new_attempt(load_no))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return next(self.read_parts(1))

    def read_parts(self, n_parts: int) -> Iterator[DataFrame]:
        """Yield the current snapshot in parts, each of which scans only its own buckets."""
        buckets = list(enumerate(self._buckets()))
        for part_no in range(min(n_parts, len(buckets))):
            yield self._merge(dict(buckets[part_no::n_parts]), len(buckets))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose first key column is in ``keys``, using bucket pruning."""
        key_col, buckets = self.key[0], self._buckets()
        if not any(buckets):
            return self._empty
        typed_keys = keys.select(
            F.col(key_col).cast(self._empty.schema[key_col].dataType)
        )
        distinct_keys = materialize(typed_keys.dropna().distinct())
        key_sample = distinct_keys.select(key_col, self._bucket_no(len(buckets))).take(
            FEW_KEYS + 1
        )
        if len(key_sample) <= FEW_KEYS:
            key_filter = F.col(key_col).isin([key for key, _ in key_sample])
            runs_by_bucket = {
                bucket_no: buckets[bucket_no] for _, bucket_no in key_sample
            }
            return self._merge(
                runs_by_bucket, len(buckets), lambda df: df.filter(key_filter)
            )
        runs_by_bucket = self._runs_for(distinct_keys, buckets)
        candidates_df = self._merge(
            runs_by_bucket,
            len(buckets),
            lambda df: prefilter_by_keys(df, distinct_keys, key_col),
        )
        return candidates_df.join(
            distinct_keys.hint("merge"), key_col, "left_semi"
        ).select(self._empty.columns)

    def obsolete_folders(self) -> list[str]:
        """List the run folders that new readers no longer use, for a retention job to delete."""
        all_runs = [
            run
            for load in self.loads().items()
            for run in self._runs_of(*load).values()
        ]
        live_folders = {run.folder for runs in self._buckets() for run in runs}
        return [
            f"{self.folder}/{run.folder}"
            for run in all_runs
            if run.folder not in live_folders
        ]

    def _buckets(self, before: int | None = None) -> list[list[Run]]:
        """Return each bucket's runs, oldest first. Streaming writes avoid listing all loads."""
        loads = (before and self.loads(before - 1)) or self.loads()
        if not loads:
            return [[] for _ in range(MIN_BUCKETS)]
        load_no, folder = max(loads.items())
        if before is not None and before < load_no:
            raise ValueError(
                f"load {before} cannot follow load {load_no} in {self.folder}"
            )
        manifest = json.loads(
            read_text_file(self.spark, f"{folder}/{_PREVIOUS_RUNS_FILE}")
        )
        buckets = [[Run(*run) for run in runs] for runs in manifest]
        for bucket_no, run in self._runs_of(load_no, folder).items():
            buckets[bucket_no].append(run)
        return buckets

    def _runs_of(self, load_no: int, folder: str) -> dict[int, Run]:
        bucket_sizes: dict[int, int] = {}
        for path, n_bytes in get_file_sizes(
            self.spark, folder, "_bucket=*/part-*"
        ).items():
            bucket_no = int(path.split("/")[-2].removeprefix("_bucket="))
            bucket_sizes[bucket_no] = bucket_sizes.get(bucket_no, 0) + n_bytes
        attempt_path = "/".join(folder.split("/")[-2:])
        return {
            n: Run(load_no, f"{attempt_path}/_bucket={n}", size)
            for n, size in bucket_sizes.items()
        }

    def _bucket_no(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(n_buckets)).cast("int")

    def _runs_for(
        self, df: DataFrame, buckets: list[list[Run]]
    ) -> dict[int, list[Run]]:
        bucket_rows = df.select(self._bucket_no(len(buckets))).distinct().collect()
        return {bucket_no: buckets[bucket_no] for (bucket_no,) in bucket_rows}

    def _open(self, runs: Iterable[Run]) -> DataFrame:
        return self._read(sorted({f"{self.folder}/{run.folder}" for run in runs}))

    def _merge(
        self,
        runs_by_bucket: Mapping[int, Sequence[Run]],
        n_buckets: int,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key across the runs in ``runs_by_bucket``."""
        if not any(runs_by_bucket.values()):
            return self._empty
        # Runs written before a bucket split also contain other buckets' rows. Filter those out.
        first_loads = (
            runs_by_bucket[n][0].load if runs_by_bucket.get(n) else 2**63 - 1
            for n in range(n_buckets)
        )
        first_load = long_array_literal(first_loads)[self._bucket_no(n_buckets)]
        base_df = self._open(
            run for runs in runs_by_bucket.values() for run in runs[:1]
        )
        base_df = prefilter(base_df.filter(F.col("load") == first_load)).drop("load")
        if not (
            delta_runs := [run for runs in runs_by_bucket.values() for run in runs[1:]]
        ):
            return base_df
        delta_df = prefilter(self._open(delta_runs).filter(F.col("load") > first_load))
        latest_df = top_k_per_group(delta_df, self.key, [F.desc("load")], 1, "_age")
        return self._overlay(base_df, latest_df.drop("_age", "load"))

    def _newer_than_stored(
        self, df: DataFrame, runs_by_bucket: Mapping[int, Sequence[Run]]
    ) -> DataFrame:
        key = F.struct(*self.key)
        version = F.struct(*self.newest_by)
        stored_df = self._open(run for runs in runs_by_bucket.values() for run in runs)
        stored_versions = prefilter_by_keys(stored_df, df, self.key[0]).select(
            key, version
        )
        is_stale = (key == F.col("_key")) & (version <= F.col("_version"))
        return df.join(stored_versions.toDF("_key", "_version"), is_stale, "left_anti")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, self.key, "left_anti")
            .select(base_df.columns)
            .unionByName(updates_df)
        )

    def _commit(
        self, df: DataFrame, previous_runs: list[list[Run]], folder: str
    ) -> None:
        write_text_file(
            self.spark, f"{folder}/{_PREVIOUS_RUNS_FILE}", json.dumps(previous_runs)
        )
        sorted_df = (
            df.withColumn("_bucket", self._bucket_no(len(previous_runs)))
            .hint("rebalance", "_bucket")
            .sortWithinPartitions("_bucket", *self.key)
        )
        sorted_df.write.mode("append").options(**MARKED).partitionBy("_bucket").parquet(
            folder
        )


def _split_oversized_buckets(
    buckets: list[list[Run]], new_bytes: int
) -> list[list[Run]]:
    """Double the bucket count while buckets are too large. Halves share runs until compaction."""
    total_bytes = new_bytes + sum(run.n_bytes for runs in buckets for run in runs)
    while total_bytes > len(buckets) * BUCKET_BYTES and len(buckets) < MAX_BUCKETS:
        buckets = [
            [run._replace(n_bytes=run.n_bytes // 2) for run in runs]
            for runs in buckets * 2
        ]
    return buckets


def _select_runs_to_compact(
    buckets: Mapping[int, list[Run]], fan_in: int, most: int
) -> dict[int, list[Run]]:
    """Select the longest top tiers with at least ``fan_in`` runs, from up to ``most`` buckets."""
    tiers = {bucket_no: _get_top_tier(runs) for bucket_no, runs in buckets.items()}
    candidates = sorted(
        tiers, key=lambda bucket_no: (-len(tiers[bucket_no]), bucket_no)
    )[:most]
    return {
        bucket_no: tiers[bucket_no]
        for bucket_no in candidates
        if len(tiers[bucket_no]) >= fan_in
    }


def _get_top_tier(runs: list[Run]) -> list[Run]:
    """Return the runs starting at the oldest one that is no larger than all later runs combined."""
    for i, run in enumerate(runs):
        if run.n_bytes <= sum(later_run.n_bytes for later_run in runs[i + 1 :]):
            return runs[i:]
    return []
